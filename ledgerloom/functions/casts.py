"""Safe typing of raw text: a value that does not parse becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_text

_INT = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Accepted date layouts: (shape the whole text must have, Spark datetime pattern).
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
)


def try_int(c: Column | str, cleaned: bool = False) -> Column:
    """Cleaned text that is an optional minus and digits, as a 32-bit int; else NULL."""
    s = c if cleaned else clean_text(c)
    return F.when(s.rlike(_INT), s.try_cast("int"))


def try_decimal(c: Column | str, precision: int = 18, scale: int = 2, cleaned: bool = False) -> Column:
    """Cleaned text of digits with an optional fraction, as decimal rounded half away from zero."""
    s = c if cleaned else clean_text(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def try_date(c: Column | str, formats=DATE_FORMATS, cleaned: bool = False) -> Column:
    """Cleaned text in one of the accepted layouts that is a real calendar date; else NULL."""
    s = c if cleaned else clean_text(c)
    parsed = None
    for shape, pattern in formats:
        candidate = F.when(s.rlike(shape), F.try_to_date(s, pattern))
        parsed = candidate if parsed is None else F.coalesce(parsed, candidate)
    return parsed

"""String cleaning expressions.

All of them are native Catalyst expressions (no Python UDF), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the ASCII
# separators 0x1C-0x1F.  Java's \s with UNICODE_CHARACTER_CLASS misses those four.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, CR, LF, no-break spaces...)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def clean_text(c: Column | str) -> Column:
    """Trim outer U+0020 spaces, then delete every double quote; empty becomes NULL.

    Trimming happens before unquoting, so spaces inside quotes survive:
    ' "Apple" ' → 'Apple', but '" Apple "' → ' Apple '.
    """
    trimmed = F.btrim(_col(c), F.lit(" "))
    return F.nullif(F.replace(trimmed, F.lit('"'), F.lit("")), F.lit(""))


def normalize_email(c: Column | str) -> Column:
    """clean_text, then lower case."""
    return F.lower(clean_text(c))


def strip_footnotes(c: Column | str) -> Column:
    """Remove every bracketed footnote such as '[n 3]' (shortest match), then strip."""
    return unicode_strip(F.regexp_replace(_col(c), r"\[.*?\]", ""))


def clean_numeric_text(c: Column | str) -> Column:
    """Cast to text, remove '[...]', then '(...)', then thousands commas, then strip."""
    s = _col(c).cast("string")
    s = F.regexp_replace(s, r"\[.*?\]", "")
    s = F.regexp_replace(s, r"\(.*?\)", "")
    s = F.replace(s, F.lit(","), F.lit(""))
    return unicode_strip(s)


def placeholders_to_null(c: Column | str) -> Column:
    """NULL for text starting with an em dash, exactly 'N/A' or '-', or blank."""
    s = _col(c)
    return F.when(~s.rlike(rf"(?s)^(—.*|N/A|-|{_WS}*)\z"), s)


# A finite decimal number as Python's float() reads it (sign, digits with an
# optional fraction, optional exponent); 'nan', 'inf' and Java's '12d' excluded.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_number_or_null(c: Column | str) -> Column:
    """Parse a finite decimal number as double; anything else is NULL."""
    s = _col(c)
    v = F.when(s.rlike(_NUMBER), s.try_cast("double"))
    return F.when(F.abs(v) <= F.lit(1.7976931348623157e308), v)

# Java's '$' also matches before a final line terminator, so patterns here end
# with '\z' (the very end of the text) wherever the whole value must match.

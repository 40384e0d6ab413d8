"""Column → Column expressions used by the cleaning, typing and reporting steps."""

from ledgerloom.functions.casts import try_date, try_decimal, try_int
from ledgerloom.functions.segments import (
    age_group,
    age_in_years,
    brand_tier,
    days_to_deliver,
    delivery_status,
)
from ledgerloom.functions.text import (
    clean_numeric_text,
    clean_text,
    normalize_email,
    placeholders_to_null,
    strip_footnotes,
    to_number_or_null,
    unicode_strip,
)

__all__ = [
    "age_group",
    "age_in_years",
    "brand_tier",
    "clean_numeric_text",
    "clean_text",
    "days_to_deliver",
    "delivery_status",
    "normalize_email",
    "placeholders_to_null",
    "strip_footnotes",
    "to_number_or_null",
    "try_date",
    "try_decimal",
    "try_int",
    "unicode_strip",
]

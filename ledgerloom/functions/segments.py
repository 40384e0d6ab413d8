"""Business bands used by the reporting views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brands reported as the premium tier.
PREMIUM_BRANDS = ("Apple", "Samsung")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_in_years(birthday: Column | str, as_of: dt.date) -> Column:
    """Calendar-year boundaries crossed: year(as_of) - year(birthday)."""
    return (F.lit(as_of.year) - F.year(_col(birthday))).cast("int")


def age_group(age: Column | str) -> Column:
    """Child (<18, negatives too), Young Adult, Adult, Mid Age, Senior, else Elder (NULL too)."""
    a = _col(age)
    return (
        F.when(a < 18, "Child")
        .when(a.between(18, 24), "Young Adult")
        .when(a.between(25, 34), "Adult")
        .when(a.between(35, 49), "Mid Age")
        .when(a.between(50, 64), "Senior")
        .otherwise("Elder")
    )


def days_to_deliver(order_date: Column | str, delivery_date: Column | str) -> Column:
    """Signed days from order to delivery."""
    return F.datediff(_col(delivery_date), _col(order_date))


def delivery_status(days: Column | str) -> Column:
    """Fast up to 3 days (negatives too), Standard 4-7, else Delayed (NULL too)."""
    d = _col(days)
    return F.when(d <= 3, "Fast").when(d.between(4, 7), "Standard").otherwise("Delayed")


def _collation_key(c: Column) -> Column:
    # Case-insensitive comparison that ignores trailing spaces.
    return F.upper(F.rtrim(c))


def brand_tier(brand: Column | str, premium=PREMIUM_BRANDS) -> Column:
    """'Premium' for a premium brand (ignoring case and trailing spaces), else 'Standard'."""
    keys = [p.upper().rstrip(" ") for p in premium]
    return F.when(_collation_key(_col(brand)).isin(keys), "Premium").otherwise("Standard")

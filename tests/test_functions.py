"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    age_group, age_in_years, brand_tier, clean_numeric_text, clean_text, delivery_status, normalize_email,
    placeholders_to_null, strip_footnotes, to_number_or_null, try_date, try_decimal, try_int, unicode_strip,
)


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    assert _one(spark, clean_text, [' "Apple" ', '" Apple "', "  ", '""', None, "a\tb "]) == [
        "Apple", " Apple ", None, None, None, "a\tb"]
    assert _one(spark, normalize_email, [' "A@B.COM" ']) == ["a@b.com"]


def test_typed_casts(spark):
    assert _one(spark, try_int, ['"42"', "1.5", "1e3", "2147483648", "", "-7", "12\n", "n/a"]) == [42, None, None, None, None, -7, None, None]
    assert _one(spark, try_decimal, ["1.005", "-1.005", "abc", "", "$5", "1,000.00", "12"]) == [
        decimal.Decimal("1.01"), decimal.Decimal("-1.01"), None, None, None, None, decimal.Decimal("12.00")]
    assert _one(spark, try_date, ["2024-03-04", "20240304", "3/4/2024", "03/04/2024", "2024-02-30", "2024-03-04 junk", "unknown"]) == [
        dt.date(2024, 3, 4)] * 4 + [None, None, None]


def test_gdp_text_rules(spark):
    assert _one(spark, strip_footnotes, ["China[n 1]", "Congo (DR)", " X[1][2] "]) == ["China", "Congo (DR)", "X"]
    vals = ["1,234,567", "12,345[n 1]", "9,876 (2023)", "-5", "1e3", "(123)", "—N/a", "N/A", "-", " ", "12d", "nan", "inf"]
    cleaned = _one(spark, lambda c: to_number_or_null(placeholders_to_null(clean_numeric_text(c))), vals)
    assert cleaned == [1234567.0, 12345.0, 9876.0, -5.0, 1000.0, None, None, None, None, None, None, None, None]
    assert _one(spark, unicode_strip, ["  a \r\n", " b　"]) == ["a", "b"]


def test_bands(spark):
    assert _one(spark, age_group, [-1, 17, 18, 24, 25, 34, 35, 49, 50, 64, 65, None], "int") == [
        "Child", "Child", "Young Adult", "Young Adult", "Adult", "Adult", "Mid Age", "Mid Age", "Senior", "Senior", "Elder", "Elder"]
    assert _one(spark, delivery_status, [-1, 3, 4, 7, 8, None], "int") == ["Fast", "Fast", "Standard", "Standard", "Delayed", "Delayed"]
    assert _one(spark, brand_tier, ["Apple", "SAMSUNG", "apple  ", "Other", None, " Apple"]) == [
        "Premium", "Premium", "Premium", "Standard", "Standard", "Standard"]
    assert _one(spark, lambda c: age_in_years(c, dt.date(2025, 1, 1)), [dt.date(2000, 12, 31)], "date") == [25]

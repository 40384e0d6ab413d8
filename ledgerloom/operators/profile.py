"""Profiling operators: every statistic of a profile is computed in one aggregation pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.text import unicode_strip


def _stack(values: list[tuple[str, F.Column]], value_name: str) -> F.Column:
    """An array of (column_name, value) structs, exploded by the caller."""
    return F.array(*[F.struct(F.lit(name).alias("column_name"), v.alias(value_name)) for name, v in values])


def profile_schema(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and non-null count of each column, in table order."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def profile_nulls(df: DataFrame) -> DataFrame:
    """column_name, n_null and pct_null (100 * n_null / rows) of every column."""
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = agg.select("__n", F.explode(_stack([(c, F.col(c)) for c in df.columns], "n_null")).alias("r"))
    return stacked.select(
        "r.column_name", "r.n_null",
        F.when(F.col("__n") > 0, F.lit(100.0) * F.col("r.n_null") / F.col("__n")).alias("pct_null"),
    )


def profile_empty_strings(df: DataFrame) -> DataFrame:
    """column_name, n_empty: string values blank after stripping Unicode whitespace (NULL is not empty)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    agg = df.agg(*[F.count_if(unicode_strip(F.col(c)) == "").alias(c) for c in cols])
    return agg.select(F.explode(_stack([(c, F.col(c)) for c in cols], "n_empty")).alias("r")).select("r.*")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every repeat of a full row after its first: n copies give n-1 rows."""
    copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg((F.count("*") - 1).alias("__more")).filter("__more > 0")
    # Two steps, so that a row with millions of copies never needs a list of that length.
    blocks = copies.withColumn("__block", F.explode(F.expr("sequence(0L, (__more - 1) div 10000)")))
    each = F.explode(F.expr("sequence(1L, least(10000L, __more - 10000 * __block))"))
    return blocks.withColumn("__copy", each).drop("__more", "__block", "__copy")


def duplicate_keys(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Every row of a key after the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") > 1).drop("__n")


def value_counts(df: DataFrame, col: str, rank_name: str = "rank_no") -> DataFrame:
    """Frequency of each non-NULL value, ranked most frequent first (ties by value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return counts.withColumn(rank_name, F.row_number().over(w))


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any column."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns]))


def first_rows(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order of all columns (ascending, NULLs first): a repeatable preview."""
    cols = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)

"""Joins whose physical strategy depends on a measured size.

``broadcast_if_small`` counts a lookup side first and only hints a broadcast
below a row bound and a byte bound (fixed widths from the schema, strings and
arrays by their own lengths); above them the join stays a shuffle join, where
adaptive execution can still switch strategy or split skewed partitions.

``fan_out_join`` is for joins whose result is much larger than their input.
Adaptive execution sizes tasks by input bytes, so one busy key could leave a
single task to write most of the result; here keys are split by result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.partitioning import target_partitions
from ledgerloom.sources.storage import scratch_table

# Bounds under which a lookup side may be copied to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# For lookups that meet the rows of a fact: these are so many more that shuffling them costs most.  The byte bound stays.
FACT_LOOKUP_ROWS = 5_000_000


def _type_bytes(t: T.DataType) -> int:
    if isinstance(t, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(t, T.ShortType):
        return 2
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, T.StructType):
        return sum(_type_bytes(f.dataType) for f in t.fields)
    if isinstance(t, (T.StringType, T.BinaryType, T.ArrayType, T.MapType)):
        return 20
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """Per-row size from the schema (8 for longs and doubles, 4 for ints and dates, 20 for strings, ...)."""
    return max(8, sum(_type_bytes(f.dataType) for f in df.schema.fields))


def _row_bytes(df: DataFrame) -> Column:
    size = F.lit(estimated_row_bytes(df)).cast("bigint")
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            size += F.coalesce(F.array_size(column), F.lit(0)) * (8 + _type_bytes(field.dataType.elementType))
    return size


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether the row count and the measured size of ``df`` are within the bounds."""
    sizes = df.select(_row_bytes(df).alias("bytes")).limit(max_rows + 1)
    n, size = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return n <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Return ``df`` with a broadcast hint when its row count and measured size are under the bounds."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, key: str, rows_per_task: int = 4_000_000, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inner join on ``key`` in which each row may meet many rows of ``lookup``.

    A small lookup is broadcast.  Otherwise both sides are shuffled, and a key
    with more than ``rows_per_task`` results is split: its rows are dealt out
    by their content, and each part gets a copy of the key's lookup rows.
    """
    if is_small(lookup, max_rows):
        return rows.join(F.broadcast(lookup), key)
    results = rows.groupBy(key).agg(F.count("*").alias("__n")).join(lookup.groupBy(key).agg(F.count("*").alias("__m")), key)
    results = scratch_table(results.selectExpr(key, "__n", "__n * __m as __results"), "fan-out")
    total = results.agg(F.sum("__results")).first()[0] or 0
    tasks = max(target_partitions(rows), -(-total // rows_per_task))
    # Each of these keys has more than rows_per_task results, so there are fewer of them than tasks.
    split = results.filter(F.col("__results") > rows_per_task).select(
        key, F.least("__n", F.ceil(F.col("__results") / rows_per_task)).alias("__parts")
    )
    split = broadcast_if_small(split)
    parts = F.coalesce("__parts", F.lit(1))
    dealt = rows.join(split, key, "left").withColumn("__part", F.pmod(F.xxhash64(*rows.columns), parts))
    copies = lookup.join(split, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    # A given number of partitions is kept as it is, however few bytes they hold.
    both = [side.drop("__parts").repartition(tasks, key, "__part") for side in (dealt, copies)]
    return both[0].join(both[1], [key, "__part"]).drop("__part")

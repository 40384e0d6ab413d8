"""Exact ranks in groups of any size, without sorting a whole group in one task.

Each group is cut into ordered buckets.  Counts per bucket give every bucket
the rank at which it starts, and only the rows of one bucket are sorted
together, so a group that holds a third of all rows is ranked by as many tasks
as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_key(column: Column) -> Column:
    """A string that is never null and sorts as the column does by code point, nulls last."""
    return F.when(column.isNull(), F.lit("b")).otherwise(F.concat(F.lit("a"), column.cast("string")))


def with_rank(rows: DataFrame, name: str, within: list[str], buckets: list[str], order: list[Column]) -> DataFrame:
    """Add ``name``: the rank from 1 of each row in its ``within`` group.

    Rows are ordered by the ``buckets`` columns, the coarsest first, then by
    ``order``.  None of ``within`` and ``buckets`` may be null.  The bucket
    counts are summed level by level, so a window over them holds at most the
    values of one bucket column.
    """
    counts = rows.groupBy(*within, *buckets).agg(F.count("*").alias("__n"))
    before = None
    for depth in range(1, len(buckets) + 1):
        keys = [*within, *buckets[:depth]]
        sizes = counts if depth == len(buckets) else counts.groupBy(*keys).agg(F.sum("__n").alias("__n"))
        earlier = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
        if before is not None:
            outer = before.withColumnRenamed("__before", "__outer")
            sizes = sizes.join(outer, keys[:-1]).withColumn("__before", F.col("__before") + F.col("__outer")).drop("__outer")
        before = sizes
    keys = [*within, *buckets]
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(before, keys).withColumn(name, F.col("__before") + position).drop("__before")

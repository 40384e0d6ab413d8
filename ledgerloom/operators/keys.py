"""Dense surrogate keys (start+1 .. start+n) assigned in parallel, without sorting.

A global ``row_number()`` runs in one task.  Here each row is tagged with
``monotonically_increasing_id()`` (its partition index and its position in
that partition) and the tagged rows are written once as Parquet into the
session's shared checkpoint folder.  The written table fixes every tag, so a
small table of row counts per partition (one row per input partition) gives
each partition its offset, and the key is start + offset + position + 1.

No shuffle or sort of the rows is needed; the write is the only full pass.
The copy is removed when the process ends.  Rows that are about to be fanned out
by a join are better numbered before it: ``offset_results`` writes the short
input and tells each row which keys its results get.  A retried write task commits one attempt per partition, so positions within a
partition are always 0..n-1 and keys stay unique and dense after executor
loss.  Every later use reads the written rows, so a dimension's keys never
change between the fact that references them and the dimension itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.partitioning import deal_by_rows
from ledgerloom.sources.storage import scratch_table

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in the low 33 bits
_GROUP_BITS = 6  # 64 neighbouring rows of a partition stay together when they are dealt out


def _tagged(df: DataFrame, label: str) -> DataFrame:
    return scratch_table(df.withColumn("__tag", F.monotonically_increasing_id()), label).withColumn(
        "__part", F.shiftrightunsigned("__tag", _POSITION_BITS)
    )


def _before_each_part(tagged: DataFrame, n: Column) -> DataFrame:
    """(__part, __before): the sum of ``n`` over all partitions before.  One row per written partition."""
    sizes = tagged.groupBy("__part").agg(F.sum(n).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))


def assign_surrogate_keys(df: DataFrame, key_name: str, start: int | Column = 0, together: str | None = None) -> DataFrame:
    """Return ``df`` with ``key_name`` = distinct integers start+1 .. start+count(df), as bigint, first.

    ``start`` may be a literal or a scalar column (for example the maximum
    existing key of a previous load).  Rows that share the value of ``together``
    get keys that follow one another, so ``key_runs`` of them is short.
    """
    if together:
        df = df.repartition(together).sortWithinPartitions(together)
    tagged = _tagged(df, key_name.replace("_", "-"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    keyed = tagged.join(F.broadcast(_before_each_part(tagged, F.lit(1))), "__part")
    position = F.col("__tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    key = (start_col + F.col("__before") + position + F.lit(1)).cast("bigint").alias(key_name)
    return keyed.select(key, *[F.col(c) for c in df.columns])


def key_runs(df: DataFrame, id_name: str, key: str) -> DataFrame:
    """The keys of each id: (id, <key>_runs, <key>_n), as runs (first, n) of consecutive numbers, and how many there are."""
    place = F.row_number().over(Window.partitionBy(id_name).orderBy(key))
    runs = df.select(id_name, key, (F.col(key) - place).alias("__run")).groupBy(id_name, "__run").agg(
        F.struct(F.min(key).alias("first"), F.count("*").alias("n")).alias("__keys")
    )
    return runs.groupBy(id_name).agg(F.collect_list("__keys").alias(f"{key}_runs"), F.sum("__keys.n").alias(f"{key}_n"))


def keys_of_runs(runs: str) -> Column:
    """All keys in a column of ``key_runs``, as an array."""
    return F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["first"] + r["n"] - 1)))


def offset_results(rows: DataFrame, n_results: str, name: str = "offset") -> DataFrame:
    """Add ``name``: how many results all rows before this one have, where a row has ``n_results``.

    Keys offset+1 .. offset+n are then free for the results of each row, and all
    keys together have no gaps.  The rows are written once, which fixes their
    order, and come back dealt evenly over enough tasks for a join that fans
    them out.  Neighbours mostly stay together, so a task's keys do, too.
    """
    tagged = _tagged(rows, "offsets").withColumn("__group", F.shiftrightunsigned("__tag", _GROUP_BITS))
    parts = _before_each_part(tagged, F.col(n_results))
    groups = tagged.groupBy("__part", "__group").agg(F.sum(n_results).alias("__n"))
    earlier = Window.partitionBy("__part").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("__within", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).join(F.broadcast(parts), "__part")
    groups = groups.select("__group", (F.col("__before") + F.col("__within")).alias("__start"))
    # Groups are many and short, so dealing them out whole is as even as dealing out rows.  One shuffle serves this, the
    # running sum and the join.
    dealt = deal_by_rows(tagged, "__group", rows_per_task=1_000_000)
    earlier = Window.partitionBy("__group").orderBy("__tag").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("__ahead", F.coalesce(F.sum(n_results).over(earlier), F.lit(0))).join(groups, "__group")
    return placed.withColumn(name, F.col("__start") + F.col("__ahead")).select(*rows.columns, name)

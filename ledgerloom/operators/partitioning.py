"""Partition-count guards for steps whose output is much larger than their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerloom.sources.storage import scratch_table


def target_partitions(df: DataFrame) -> int:
    """Partitions for a fan-out step: the shuffle setting, and at least four tasks per core.

    Output per input row varies a lot (a hot customer yields thousands of rows
    per line), so several tasks per core let fast tasks take over the rest.
    """
    spark = df.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        n = 200
    return max(n, 4 * spark.sparkContext.defaultParallelism)


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions when it has fewer.

    Used before joins that fan each input row out to many output rows (dimension
    spelling variants, several contacts per customer): a source read as a
    single split would otherwise produce the whole expansion in one task.  A
    large input already scanned in many splits is left alone, so no shuffle is
    added where the scan is parallel enough.  Spark sorts rows before a
    round-robin repartition, so a retried task sees the same assignment.

    Meant for rows read from storage: the partition count of a scan is known
    when the plan is made, while after a shuffle it is only known at run time.
    """
    target = min_partitions or target_partitions(df)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def deal_by_rows(df: DataFrame, *keys: str, rows_per_task: int = 100_000) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into tasks of about ``rows_per_task`` rows, however many rows there are.

    Used before aggregations that hardly shrink their input: what a task holds
    is then bounded.  Adaptive execution sizes tasks by compressed bytes and
    would give each of them many times as many rows.
    """
    return df.repartition(max(target_partitions(df), -(-df.count() // rows_per_task)), *keys)


def deal_by_key(df: DataFrame, key: str, *others: str, rows_per_task: int = 30_000) -> DataFrame:
    """Shuffle ``df`` so that the rows of a ``key`` meet in one task, and add ``part``, which is NULL for them.

    What is counted per key then needs no shuffle of its own.  A key with more
    than a tenth of the ``rows_per_task`` could make its task much longer than
    others.  Its rows are dealt out by ``others`` in numbered parts of about that
    size; NULL is a key like any other.
    """
    most, seen = max(1, rows_per_task // 10), Observation()
    sizes = df.groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("__n")).observe(seen, F.sum("__n").alias("rows"))
    busy = scratch_table(sizes.filter(F.col("__n") > most), "busy-keys")
    part = F.when(F.col("__n").isNotNull(), F.pmod(F.xxhash64(*others), F.ceil(F.col("__n") / most)))
    dealt = df.join(busy, F.col(key).eqNullSafe(F.col("__key")), "left").withColumn("part", part).drop("__key", "__n")
    return dealt.repartition(max(target_partitions(df), -(-(seen.get["rows"] or 0) // rows_per_task)), key, "part")

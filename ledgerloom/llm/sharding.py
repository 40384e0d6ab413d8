"""Deal documents into shards that all hold the same mixture of sources.

The rows of each source are put in a seeded random order.  A row's place in its
source as a fraction between 0 and 1 then orders all rows together, so every
stretch of that order holds each source in proportion.  Cutting it into equal
stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ranking import group_key, with_rank

_BUCKETS = 1024


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (place in the shard, from 0) to each row.

    ``docs`` needs doc_id and source and keeps all its columns, so select only
    what is needed; columns named shard or slot are replaced.  Shards differ by
    one row at most.  Null is a source of its own.  The result is the same in
    every run; rows that share an id may swap places.
    """
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = (
        docs.drop("shard", "slot")
        .withColumn("__source", group_key(F.col("source")))
        .withColumn("__mixed", mixed)
        .withColumn("__bucket", F.shiftrightunsigned("__mixed", 54).cast("int"))
    )
    shuffled = [F.col("__mixed").bitwiseAND((1 << 54) - 1), F.col("doc_id")]
    ranked = with_rank(rows, "__rank", ["__source"], ["__bucket"], shuffled)
    sizes = rows.groupBy("__source").agg(F.count("*").alias("__rows"))
    spread = (
        ranked.join(sizes, "__source")
        .withColumn("__part", (F.col("__rank") - 0.5) / F.col("__rows"))
        .withColumn("__bucket", F.floor(F.col("__part") * _BUCKETS).cast("int"))
    )
    placed = with_rank(spread, "__place", [], ["__bucket"], [F.col("__part"), F.col("__source"), F.col("__rank")])
    total = sizes.agg(F.sum("__rows").alias("__total"))  # one row
    return (
        placed.crossJoin(F.broadcast(total))
        .withColumn("shard", F.expr(f"int((__place - 1) * {shards} div __total)"))
        .withColumn("slot", F.expr(f"__place - 1 - (shard * __total + {shards} - 1) div {shards}"))
        .drop("__source", "__mixed", "__bucket", "__rank", "__rows", "__part", "__place", "__total")
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write ``docs`` as Parquet below ``path``, one folder shard=N for each shard, rows in order of slot."""
    dealt = assign_shards(docs, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(path)

"""Mix sources to target weights by repeating or leaving out whole documents.

Every document of a source is expected to appear target / size times.  The
documents are put in order of size and these expected copies are summed up one
after another from a random start; a document is emitted once for each whole
number that its share of the sum crosses.  This systematic sampling takes each
document either the rounded-down or the rounded-up number of times, and short
and long documents in proportion, so the words taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.ranking import group_key, with_rank
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.storage import scratch_table

_BUCKETS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", -1)
    return F.array_size(F.array_remove(parts, "")).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: columns source_key, source_size, target.

    ``sizes`` has source_key and source_size.  The sources, in order of their
    keys, take the ``weights`` in turn and share out ``share`` times all words.
    No target exceeds ``most`` times its source; what is over goes to the other
    sources by weight.  With sources in order of the level at which they reach
    their limit, that level is the highest that any prefix of full sources
    leaves to the rest.  There is one row per source, so these windows are small.
    """
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("__weight", weight).withColumn("__limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("__limit") / F.col("__weight"), "source_key")
    full = F.coalesce(F.sum("__limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("__weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(share)
    return (
        limits.withColumn("__level", (budget - full) / rest)
        .withColumn("__level", F.max("__level").over(everything))
        .select("source_key", "source_size", F.least("__limit", F.col("__level") * F.col("__weight")).alias("target"))
    )


def copies_in_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add to each row of ``docs`` how often the mix takes it.

    ``docs`` needs doc_id, source and size (a count of words; null is 0) and
    keeps all its columns; source_size, target and copies are added, replacing
    columns of these names.  Null is a source of its own, after all others.  A
    source without words has target 0 and no copies.  The same rows give the
    same copies in every run; rows equal in id and size may swap theirs.
    """
    rows = (
        docs.withColumn("source_key", group_key(F.col("source")))
        .withColumn("__size", F.coalesce("size", F.lit(0)).cast("bigint"))
        .withColumn("__band", F.floor(4 * F.log2(F.col("__size") + 1)).cast("int"))
        .withColumn("__mixed", F.xxhash64(F.lit(seed), F.col("doc_id")))
        .withColumn("__bucket", F.pmod("__mixed", F.lit(_BUCKETS)).cast("int"))
    )
    sizes = rows.groupBy("source_key").agg(F.sum("__size").alias("source_size"))
    order = [F.col("__size"), F.col("__mixed"), F.col("doc_id")]
    ranked = with_rank(rows, "__rank", ["source_key"], ["__band", "__bucket"], order)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source_key")), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(F.col("__rank") * rate + start) - F.floor((F.col("__rank") - 1) * rate + start)
    return (
        ranked.drop("source_size", "target", "copies")
        .join(source_targets(sizes, weights, share, most), "source_key")
        .withColumn("copies", F.least(crossed, F.ceil(rate)).cast("int"))
        .drop("source_key", "__size", "__band", "__mixed", "__bucket", "__rank")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns unchanged.

    Sizes are the word counts of the texts.  The rows are numbered in a table, and
    only their numbers, ids, sources and sizes are ranked; the texts stay where
    they are until the copies are known.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc")
    numbered = docs.select(F.monotonically_increasing_id().alias("__row"), word_count(F.col("text")).alias("size"), whole)
    numbered = scratch_table(numbered, "numbered")
    sizes = scratch_table(numbered.select("__row", "__doc.doc_id", "__doc.source", "size"), "sizes")
    taken = copies_in_mix(sizes, weights, share, most, seed).filter("copies > 0").select("__row", "copies")
    mixed = numbered.select("__row", "__doc").join(broadcast_if_small(scratch_table(taken, "copies")), "__row")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("__copy")
    return mixed.select("__doc", copy).select(*[F.col(f"__doc.`{c}`") for c in docs.columns])

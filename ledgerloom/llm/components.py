"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.storage import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a, b): node and component, its smallest reachable node.

    Each round turns every node's links towards the smallest node around it,
    first for its larger neighbours, then for its smaller ones, which keeps
    components whole and soon leaves one star for each.  Links stay in tables;
    a node's neighbours are only ever reduced to their minimum, so a node with
    many links is no burden to one task.
    """
    edges = _both_ways(links.filter("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v"))).distinct()
    edges = scratch_table(edges, "links")
    before = None
    while True:
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = edges.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.filter("u <> v").distinct()
        # All links now lead from a node to a smaller one.
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = scratch_table(smaller.select("e.u", "e.v").filter("u <> v").distinct(), "links")
        # Done when the links are the same as a round before; sums of hashes tell.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
        before, edges = now, _both_ways(stars)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("v", "u"))

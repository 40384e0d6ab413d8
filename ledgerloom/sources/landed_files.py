"""Read landed text files into numbered lines.

Spark reads a large file in blocks, each by another task, so no task knows how
many lines come before its block.  The lines are written once with their place
in the scan; then the counts of all blocks, a small table, give every block the
number of its first line.  No file has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.storage import qualified_path, scratch_table


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, text of every line of every file below ``folder``.

    ``file_name`` is the path below the folder.  Only a line feed ends a line; a
    carriage return stays in the text.  Blank lines stay.  Files whose name
    begins with a dot or an underscore are passed over, as everywhere in Spark.
    """
    found = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
    scanned = found.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"),
    )
    lines = scratch_table(scanned, "landed")
    # The lines of a block are read one after the other, so their places have no gaps.
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    name = F.substr(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), F.lit(len(qualified_path(spark, folder)) + 2))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(broadcast_if_small(blocks), ["path", "block"]).select(name.alias("file_name"), line_no.cast("int").alias("line_no"), "text")


def landed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of landed extracts without their headers, ready for ``csv_lines``."""
    return landed_lines(spark, folder).filter("line_no > 1")

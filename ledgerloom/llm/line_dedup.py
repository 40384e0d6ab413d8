"""Drop lines that many documents share, wherever they are not in their last document.

Lines travel as 128-bit hashes, never as text.  They are range-partitioned by
hash and sorted by document and position, and one pass over each run of equal
hashes picks out the first documents that hold the line.  A run is cut into
pieces by a hash of the document, so a line that a third of all documents hold
is spread over many tasks; each piece passes on a few rows only, and learns from
them whether its line goes.  What comes back for a document is a bitmap of the
lines that it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.storage import scratch_table

_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_lines(text: Column) -> Column:
    """The lines of a text, split at each line feed; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no ASCII white space at the ends, ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    # lower() does the same to a line of ASCII characters only, many times faster.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay, for each document that loses any: doc_id, text_hash, words.

    A key of at least ``min_chars`` code points found in at least ``min_docs``
    documents keeps its lines only in the document with the largest doc_id.
    ``words`` is an array of (word, keep): bit b of ``keep`` says whether line
    64 * word + b stays.  Words in which every line stays are left out.

    Rows that share a doc_id count as one document.  Rows without one count as
    a document too, but lose no lines.
    """
    spark = docs.sparkSession
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key")).filter(F.char_length("key") >= min_chars)
    found = scratch_table(
        keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "pos"), "lines"
    )
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    found = found.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)))
    run = Window.partitionBy("h1", "h2", "piece").orderBy(F.desc("doc_id"), "pos")
    new_document = F.row_number().over(run).eqNullSafe(1) | ~F.lag("doc_id").over(run).eqNullSafe(F.col("doc_id"))
    first = (
        found.select("h1", "h2", "doc_id", "pos", "piece")
        .repartitionByRange("h1", "h2", "piece")
        .withColumn("new", new_document.cast("int"))
        .withColumn("seen", F.sum("new").over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .filter((F.col("new") == 1) & (F.col("seen") <= min_docs))
    )
    line = Window.partitionBy("h1", "h2")
    shared = first.withColumns({"last_doc": F.max("doc_id").over(line), "n": F.count("*").over(line)}).filter(F.col("n") >= min_docs)
    shared = shared.select("h1", "h2", "piece", "last_doc").distinct()
    dropped = found.join(shared, ["h1", "h2", "piece"]).filter(F.col("doc_id") < F.col("last_doc"))
    bits = F.bit_or(F.expr("shiftleft(1L, pos % 64)"))
    words = dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("word")).agg(F.bitwise_not(bits).alias("keep"))
    return words.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "keep"))).alias("words"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The rows of ``docs`` with ``text`` cut to the lines that stay, and n_lines and n_dropped added.

    Columns named n_lines or n_dropped are replaced.  A null text becomes empty.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash", "words": "__words"})
    match = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    lines = F.col("__lines")
    # Bits beyond the last line are set like those of kept lines, so the zeros are the dropped lines.
    dropped = F.flatten(
        F.transform(
            "__words",
            lambda w: F.transform(
                F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w["keep"], b) == 0), lambda b: w["word"] * 64 + b
            ),
        )
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped"))
    text = F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    )
    return (
        docs.drop("n_lines", "n_dropped")
        .join(bitmaps, match, "left")
        .withColumn("__lines", split_lines(F.col("text")))
        .withColumn("__dropped", dropped)
        .withColumn("n_lines", F.size(lines).cast("bigint"))
        .withColumn("n_dropped", F.coalesce(F.array_size("__dropped"), F.lit(0)).cast("bigint"))
        .withColumn("text", text)
        .drop("__id", "__hash", "__words", "__lines", "__dropped")
    )

"""Find documents with exactly the same text, and keep one of each.

Texts are grouped by a 128-bit hash together with the text itself, so texts
that only share a hash stay apart: the bytes decide.  Spark combines equal
texts in each task before the shuffle, so a text with millions of copies
travels once per task.  The verdict reaches the single documents by hash and
SHA-256, without their texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, keep: str = "smallest", content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` names the doc_id that stays in a group of equal texts, "smallest"
    or "largest".  A null text counts as empty.  Rows without a doc_id stay
    only in groups where no row has one.  Rows that repeat both id and text of
    the kept row are all marked kept; ``distinct_documents`` returns only one
    of them.  Other columns of ``docs`` are ignored.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    groups = (
        rows.groupBy(content_hash(F.col("text")).alias("hash"), "text")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", digest, "keep_id", "group_size")
    )
    members = rows.select("doc_id", content_hash(F.col("text")).alias("hash"), digest)
    return members.join(groups, ["hash", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame, keep: str = "smallest", content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """The rows of ``docs`` without exact copies: one whole row for each text, all columns unchanged.

    The row with the smallest or largest doc_id stays, one with an id before
    one without.  Rows that share an id and a text are told apart by their
    other columns, so the choice is the same in every run.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.col("text").isNull().alias("__no_text"))
    has_id = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    order = F.struct(has_id, F.col("doc_id"), F.to_json(whole))
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    content = F.coalesce("text", F.lit(""))
    kept = docs.groupBy(content_hash(content).alias("__hash"), content.alias("__text")).agg(pick(whole, order).alias("__row"))
    text = F.when(~F.col("__row.__no_text"), F.col("__text")).alias("text")
    return kept.select(*[text if c == "text" else F.col(f"__row.`{c}`") for c in docs.columns])

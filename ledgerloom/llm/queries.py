"""Corpus jobs over the ``documents`` table, each taking (spark, data_dir).

Every job runs its operator over the whole table and returns one row per
document, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.centroids import cluster_vectors
from ledgerloom.llm.exact_dedup import exact_copies
from ledgerloom.llm.jaccard_join import similar_groups
from ledgerloom.llm.line_dedup import drop_shared_lines
from ledgerloom.llm.piece_codec import encode_documents
from ledgerloom.llm.quality_neighbours import fit_neighbours, score_quality
from ledgerloom.llm.quality_rules import judge_documents, text_counts
from ledgerloom.llm.repeated_passages import cut_repeated_passages
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.source_mix import copies_in_mix, word_count
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.toxicity import fit_toxicity, grade_toxicity
from ledgerloom.sources.storage import scratch_table
from ledgerloom.sources.tables import table_path

SHARDS = 40
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text; the largest doc_id of each stays."""
    return exact_copies(documents(spark, data_dir), keep="largest")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many go because later documents share them, and a digest of the rest."""
    cut = drop_shared_lines(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, for shards of equal row counts and equal mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = copies_in_mix(scratch_table(docs, "sizes"), MIX_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sets of five-word shingles with a similarity of at least 0.8."""
    return similar_groups(documents(spark, data_dir))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of each document, by a model fitted on labelled documents."""
    docs = documents(spark, data_dir)
    return grade_toxicity(docs, fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text that they decode to.

    ``tokenizer_dir`` holds the model file and defaults to TOKENIZER_DIR.
    """
    encoded = encode_documents(documents(spark, data_dir), piece_model(tokenizer_dir), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def piece_model(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by the labels of its neighbours; a third of the labels is held out for tests."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_quality(docs, fit_neighbours(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, and whether it stays within the usual range of its language and source."""
    counts = scratch_table(text_counts(documents(spark, data_dir)), "counts")
    return judge_documents(counts).drop("lang", "source")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in passages of 100 bytes or more found earlier, and a digest of the rest."""
    cut = cut_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 4,096 tokens."""
    return count_tokens(documents(spark, data_dir), piece_model(tokenizer_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of each vector of ``embeddings``, with a digest of the centroid."""
    clustered = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)

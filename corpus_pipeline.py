"""Prepare the ``documents`` table for training: from raw texts to token ids.

Each stage takes (spark, docs, data_dir) and returns the documents that go on;
the last one returns their token ids.  Every stage's result is written to shared
storage and read again for the next, so a lost executor never repeats more than
the stage at work.  A stage removes the scratch tables of earlier ones unless its
documents are still read from them.

All stages treat odd rows alike: a null text counts as empty, and an empty text
is a document like any other.  Rows that repeat an id and a text leave one
document.  Other columns go through unchanged, up to the last stage.  Without
documents the result is empty.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.exact_dedup import distinct_documents
from ledgerloom.llm.jaccard_join import similar_groups
from ledgerloom.llm.piece_codec import encode_documents
from ledgerloom.llm.queries import MIX_SHARE, MIX_WEIGHTS, documents, piece_model
from ledgerloom.llm.source_mix import mixed_documents
from ledgerloom.llm.toxicity import fit_toxicity, without_toxic
from ledgerloom.sources.storage import new_run_id, remove_scratch, scratch_tables, store_path
from ledgerloom.sources.tables import table_path


_left: list[tuple] = []  # scratch tables of earlier stages


def _stage(step):
    @wraps(step)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        read = {part for file in docs.inputFiles() for part in file.split("/")}
        done = [table for table in _left if table[1].getName() not in read]
        remove_scratch(done)
        before = scratch_tables()
        try:
            return step(spark, docs, data_dir)
        finally:
            _left[:] = [t for t in _left if t not in done] + [t for t in scratch_tables() if t not in before]

    return run


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))))


@_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest doc_id."""
    return distinct_documents(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    others = similar_groups(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE)


@_stage
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, ids and n_tokens."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table; each run keeps its results in a folder of its own."""
    if not os.path.isfile(piece_model()):  # the last stage needs it, hours later
        raise FileNotFoundError(piece_model())
    docs, folder = documents(spark, data_dir), store_path(spark, "corpus", new_run_id())
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from ledgerloom.sources.storage import scratch_table, scratch_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 299: every fifth is toxic, 290 copies 280 exactly, and 291 copies 281 but for one word."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    texts = {i: " ".join([*(word() for _ in range(70)), *(["vilest insult"] if i % 5 == 0 else [])]) for i in range(300)}
    texts |= {290: texts[281], 291: texts[282] + " end", 292: None, 293: ""}
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, texts


def check(rows, texts: dict) -> None:
    library = sentencepiece.SentencePieceProcessor(model_file=corpus_pipeline.piece_model())
    copies = Counter(r.doc_id for r in rows)
    stay = {i for i in texts if i % 5 and i not in (290, 291, 293)}
    assert {i for i in copies if texts[i]} == {i for i in stay if texts[i]}  # each at least once: the mix takes 1.5 times all words
    assert set(copies.values()) == {1, 2}
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)


def test_documents_that_go_and_stay(spark, folder):
    check(corpus_pipeline.run(spark, folder[0]).collect(), folder[1])


def test_stages_can_be_chained_without_writing(spark, folder):
    docs = corpus_pipeline.documents(spark, folder[0])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder[0])
    check(docs.collect(), folder[1])


def test_a_run_after_a_failed_one_succeeds(spark, folder, monkeypatch):
    def fails(spark, docs, data_dir):
        scratch_table(docs.select("doc_id"), "half-done")
        raise RuntimeError("lost")

    before = len(scratch_tables())
    for _ in range(2):
        with monkeypatch.context() as patch:
            patch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:2], ("fails", corpus_pipeline._stage(fails))])
            with pytest.raises(RuntimeError, match="lost"):
                corpus_pipeline.run(spark, folder[0])
    check(corpus_pipeline.run(spark, folder[0]).collect(), folder[1])
    assert len(scratch_tables()) <= before + 5


def test_a_missing_model_stops_the_run_at_once(spark, folder, monkeypatch):
    monkeypatch.setitem(os.environ, "TOKENIZER_DIR", "/nowhere")
    monkeypatch.setattr(corpus_pipeline, "STAGES", None)
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, folder[0])

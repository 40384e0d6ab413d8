"""Corpus operators against plain versions of the same rules, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerloom.llm import piece_codec
from ledgerloom.llm.exact_dedup import distinct_documents, exact_copies
from ledgerloom.llm.jaccard_join import similar_groups
from ledgerloom.llm.line_dedup import drop_shared_lines
from ledgerloom.llm.piece_codec import encode_documents
from ledgerloom.llm.quality_neighbours import fit_neighbours, score_quality
from ledgerloom.llm.quality_rules import group_limits, judge_documents, text_counts
from ledgerloom.llm.repeated_passages import cut_repeated_passages
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.source_mix import copies_in_mix, mixed_documents, source_targets, word_count
from ledgerloom.llm.toxicity import fit_toxicity, grade_toxicity, without_toxic

# Extra columns named like results or like columns the operators make for themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, size bigint, hash string, n string"


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared lines and passages, blanks, nulls and one long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéßо") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(80).split(), prose(60)
    near = [" ".join(w if rng.random() > 0.01 else word() for w in base) for _ in range(12)]
    notice = "  All rights RESERVED by the owner \t"
    shared = [f"{prose(12)}\n{notice.upper() if k % 2 else notice}\n{passage}\n{prose(9)}" for k in range(5)]
    odd = [None, None, "", "", " \n\t ", "one", "ONE", "a b c d", "x" * 400, "ab " * 300, "\n\n\n", "\x85 nbsp\xa0word", "### $$$ | <a>"]
    return [*near, *shared, *odd, base[0], " ".join(base), " ".join(base), prose(20_000), *(prose(30) for _ in range(8))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    source = lambda i: None if i % 7 == 0 else f"s{i % 3}"
    rows = [(i, t, "en" if i % 5 else None, source(i), None, "x", i, "h", "n") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_by_bytes_even_when_hashes_collide(docs, texts, keep):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    pick = min if keep == "smallest" else max
    for extra in ({}, {"content_hash": F.length}):
        found = _by_id(exact_copies(docs, keep, **extra))
        assert len(found) == len(texts)
        for text, ids in groups.items():
            digest = hashlib.sha256(text.encode()).hexdigest()
            for i in ids:
                assert found[i][1:] == (pick(ids), len(ids), i == pick(ids), digest)
        kept = distinct_documents(docs, keep, **extra)
        assert kept.columns == docs.columns
        assert {r.doc_id: r.text for r in kept.collect()} == {pick(ids): texts[pick(ids)] for ids in groups.values()}


def test_repeated_rows_leave_one_document(docs):
    twice = docs.union(docs)
    assert distinct_documents(twice).count() == distinct_documents(docs).count()


def test_shared_lines_stay_in_the_last_document_only(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    found = _by_id(drop_shared_lines(docs))
    for i, t in texts.items():
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
    assert sum(r.n_dropped for r in found.values()) >= 8  # two lines of each of the five texts made to share them, but for the last


def test_similar_groups_match_all_pairs(docs, texts):
    grams = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        grams[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(grams[a] & grams[b])
                if a != b and both and 100 * both >= 80 * len(grams[a] | grams[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = _by_id(similar_groups(docs))
    assert {i: tuple(r[1:]) for i, r in found.items()} == {i: (len(grams[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 8


def test_similar_groups_of_rows_with_shared_and_missing_ids(spark):
    one, two = (" ".join(f"{name}{k}" for k in range(size)) for name, size in (("a", 60), ("b", 200)))
    rows = [(4, one), (4, two), (4, two), (5, f"{one} more"), (6, f"{two} more"), (7, "nothing like the others at all"), (None, one)]
    groups = similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=str) == [(4, 4), (4, 4), (4, 4), (5, 4), (6, 4), (7, 7), (None, 4)]


def test_repeated_passages_match_a_scan_of_all_places(docs, texts):
    found, seen = _by_id(cut_repeated_passages(docs)), set()
    for i, t in texts.items():
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        runs = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2])))
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        assert tuple(found[i][1:]) == (len(data), int(gone.sum()), runs, kept)


def test_shards_are_even_in_rows_and_sources(docs, texts):
    rows = assign_shards(docs.select("doc_id", "source", "kept"), 7, seed=3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = Counter((r.shard, r.source) for r in rows)
    for source in {r.source for r in rows}:
        counts = [mixture[s, source] for s in range(7)]
        assert max(counts) - min(counts) <= 2


def test_mix_targets_and_copies(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 100), ("d", 0)], "source_key string, source_size bigint")
    targets = {r.source_key: r.target for r in source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # Of 315 words, b may give 20 and d none; a and c share the other 295 as 3 to 2.
    assert targets == pytest.approx({"a": 177.0, "b": 20.0, "c": 118.0, "d": 0.0})

    plain = spark.range(6000).selectExpr("id doc_id", "if(id < 4000, 's', null) source", "10 + id % 50 size", "'x' copies")
    taken = copies_in_mix(plain, (1, 3), 1.2).selectExpr("*", "size * copies taken")
    for r in taken.groupBy("source", "target").agg({"taken": "sum", "copies": "max"}).collect():
        assert r["sum(taken)"] == pytest.approx(r.target, rel=0.01) and r["max(copies)"] <= 2
    mixed = mixed_documents(docs, (1, 1), 2.0)
    assert mixed.columns == docs.columns
    words = docs.select(word_count(docs.text).alias("w")).agg({"w": "sum"}).first()[0]
    assert mixed.select(word_count(mixed.text).alias("w")).agg({"w": "sum"}).first()[0] == 2 * words


def test_ids_are_those_of_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = _by_id(encode_documents(docs, path, decode=True))
    for i, t in texts.items():
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids) == (t or "")


def test_the_encoder_remembers_little(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(piece_codec, "_CACHED", 50)
    monkeypatch.setattr(piece_codec, "_PAIRS", 40)
    codec = piece_codec.PieceCodec(library.serialized_model_proto())
    for k in range(200):  # made-up words, some in every text and some in one
        text = f"usual words return, rare{k * 7919} ones{k} don't \u4e00{k} \U0001f600 {'ab' * (k % 9)}"
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert len(codec) <= 60 and len(codec.older) <= 60 and len(codec.pairs) <= 40
        assert "words" in codec
    assert all(isinstance(pair, int) for pair in codec.pairs)


def test_new_words_of_many_texts_are_searched_side_by_side(monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = piece_codec.PieceCodec(library.serialized_model_proto())
    alone = []
    monkeypatch.setattr(codec, "pieces", lambda text, pieces=codec.pieces: alone.append(text) or pieces(text))
    rng = random.Random(9)  # made-up words, some of characters that have no piece
    word = lambda: "".join(rng.choice("abeinrst'-éß\u4e00\U0001f600\U000f0000") for _ in range(rng.randint(0, 14)))
    texts = [" " + " ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["", " ", "  a", " " + "ab" * 90]
    monkeypatch.setattr(piece_codec, "_TOGETHER", 5_000)
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert all(len(text) > 64 or text[0] != "\u2581" for text in alone)


def test_quality_rules_keep_usual_documents(spark):
    # Invented texts: ordinary ones, and a few full of symbols in the same source.
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + ("***" if i < 10 else "") for _ in range(60)), None, "s") for i in range(200)]
    rows += [(200, None, "en", None), (201, "same old words " * 30, "en", "s")]
    judged = _by_id(judge_documents(text_counts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))))
    assert {i for i, r in judged.items() if not r.kept} == {*range(10), 200, 201}
    assert {i for i, r in judged.items() if r.base_failed} == {200, 201}
    assert (judged[5].n_words, judged[5].word_chars, judged[5].n_symbols, judged[201].n_repeat_words) == (60, 480, 180, 90)


def test_quality_limits_follow_the_spread_of_each_group(spark):
    # Invented measures: word length varies three times as much in source b, and some of its documents repeat words.
    rows = [
        ("en", source, 5 + spread * (i % 11 - 5) / 50, 0.0, 0.0, 0.15 if source == "b" and i % 20 == 0 else 0.0)
        for source, spread in (("a", 1), ("b", 3)) for i in range(440)
    ]
    names = "group_lang string, group_source string, word_length double, symbols double, dup_lines double, repeats double"
    a, b = group_limits(spark.createDataFrame(rows, names)).orderBy("group_source").collect()
    assert b.high_word_length - b.low_word_length == pytest.approx(3 * (a.high_word_length - a.low_word_length))
    assert a.high_repeats < 0.15 < b.high_repeats


def test_strings_that_collide_modulo_powers_of_two_differ(spark):
    # Made up: for every odd base, these two have the same polynomial hash modulo 2**64.
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = "".join("ba"[i.bit_count() % 2] for i in range(1024))
    rows = [(1, f"{one}\n{two}", "en", "s"), (2, one, "en", "s"), (3, two, "en", "s"), (4, f"{one}\n{one}", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert {i: r.n_dup_lines for i, r in _by_id(text_counts(docs)).items()} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert {i: r.component_id for i, r in _by_id(similar_groups(docs)).items()} == {1: 1, 2: 2, 3: 3, 4: 4}
    assert {i: r.n_removed for i, r in _by_id(cut_repeated_passages(docs, 1024)).items()} == {1: 0, 2: 1024, 3: 1024, 4: 2049}


@pytest.fixture(scope="module")
def corpus(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet"), spark.read.parquet(f"{mid_dir}/labels.parquet")


def test_quality_on_held_out_labels(corpus):
    docs, labels = corpus
    model = fit_neighbours(docs, labels.filter("doc_id % 2 = 0"))
    rows = score_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in rows]
    assert np.mean(right) > 0.95


def test_toxicity_on_held_out_labels(corpus):
    docs, labels = corpus
    model = fit_toxicity(docs, labels.filter("doc_id % 2 = 0"))
    graded = grade_toxicity(docs, model)
    rows = graded.join(labels.filter("doc_id % 2 = 1").select("doc_id", F.col("toxic").alias("label")), "doc_id").collect()
    clean = [r.severity for r in rows if r.label == 0]
    toxic = [r.severity for r in rows if r.label == 1]
    assert np.mean(toxic) > np.mean(clean) + 0.3
    assert without_toxic(docs, model).count() == graded.filter("not toxic").count()


@pytest.mark.parametrize("case", ["late letters", "many forms"])
def test_toxicity_tells_words_with_one_beginning_apart(spark, case):
    # Invented words: clean and toxic documents share all beginnings of six bytes.
    def text(i: int, toxic: bool) -> str:
        if case == "late letters":
            return f"filler{i % 7} " + ("grundlagenzorn" if toxic else "grundlagentext")
        return " ".join(f"wortgut{chr(97 + (i + k) % 26)}" for k in range(9 if toxic else 1))

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(table, table.filter("doc_id < 200").select("doc_id", "toxic"))
    found = {r.doc_id for r in grade_toxicity(table, model).filter("toxic and doc_id >= 200").collect()}
    assert found == set(range(200, 400, 4))


def test_empty_tables(spark, empty, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    no_labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    results = [
        exact_copies(empty), distinct_documents(empty), drop_shared_lines(empty), similar_groups(empty), cut_repeated_passages(empty),
        assign_shards(empty, 3), copies_in_mix(empty, (1,)), encode_documents(empty, path), judge_documents(text_counts(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert score_quality(docs, fit_neighbours(docs, no_labels)).filter("score = 0.5").count() == docs.count()
    assert grade_toxicity(docs, fit_toxicity(docs, no_labels)).filter("toxic").count() == 0

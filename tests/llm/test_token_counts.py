"""Token counts against the library itself."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import pytest
import sentencepiece

from ledgerloom.llm.token_counts import _CHUNK, TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return TokenCounter(file.read())


def made_up_texts() -> list[str]:
    r = random.Random(5)
    alphabets = ["ab ", "the quick brown fox", "éàü ß", "0123456789.,", "日本語のテキスト ", "\n\t {}();=", "\U0001f600́x▁"]
    texts = ["".join(r.choice(a) for _ in range(r.randrange(400))) for a in alphabets for _ in range(12)]
    return [*texts, "", " ", "\n", "<s>a</s><unk><0x41>", "\x00", "a" * 5000, "ab" * 999, " " * 700, "internationalisation" * 60]


def test_counts_are_those_of_the_library(counter, library):
    texts = made_up_texts()
    assert counter.count(texts).tolist() == [len(ids) for ids in library.encode(texts)]


def test_long_runs_are_put_together_from_chunks(counter, library):
    r = random.Random(6)
    for size in (_CHUNK - 1, _CHUNK, _CHUNK + 1, 7 * _CHUNK, 40 * _CHUNK + 3):
        run = "".join(r.choice("aeinrst") for _ in range(size))
        assert counter.count([run, "x " + run + " y"]).tolist() == [len(library.encode(t)) for t in (run, "x " + run + " y")]


def test_pieces_survive_as_if_both_were_merged_in_one(counter):
    r = random.Random(7)
    for _ in range(60):  # made-up pieces, many with equal scores
        pieces = {"".join(r.choice("ab") for _ in range(r.randrange(2, 6))) for _ in range(12)}
        made_up = object.__new__(TokenCounter)
        made_up.scores = dict.fromkeys("ab", 0.0) | {piece: -float(r.randrange(6)) for piece in pieces}
        made_up.merges = made_up._merges
        for left in ("", *made_up.scores):
            for right in made_up.scores:
                parts = [*left, *right]
                while best := max(((made_up.scores[a + b], -k) for k, (a, b) in enumerate(pairwise(parts)) if a + b in made_up.scores), default=None):
                    parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]
                assert made_up._survives(left, right) == (parts == [p for p in (left, right) if p])
    counter.count(made_up_texts())
    merged = counter.merges.cache_info()
    assert 0 < 5 * merged.misses < merged.hits  # each piece once, not once for each pair


def test_counts_stay_right_when_transitions_are_forgotten(counter, library, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.token_counts._MOST_TRANSITIONS", 10)
    for text in made_up_texts()[:20]:
        assert counter.count([text]).tolist() == [len(library.encode(text))]


def test_new_transitions_are_put_into_the_arrays_together(library, monkeypatch):
    with open(MODEL, "rb") as file:
        counter = TokenCounter(file.read())
    texts = made_up_texts()
    expected = [len(ids) for ids in library.encode(texts)]
    arrays = counter.keys
    assert counter.count(texts).tolist() == expected
    assert counter.keys is arrays and len(counter.recent) > 1000  # not copied for each character
    assert counter.count(texts).tolist() == expected and not counter.recent and (counter.keys[1:] > counter.keys[:-1]).all()
    counter._forget()
    monkeypatch.setattr("ledgerloom.llm.token_counts._MOST_RECENT", 50)
    assert counter.count(texts).tolist() == expected and len(counter.recent) <= 50


def test_documents_with_nulls_repeats_and_other_columns(spark, library):
    long = "several words and more " * 9000
    rows = [(1, None, "x"), (2, "", "x"), (3, "two words", "x"), (3, "two words", "x"), (None, "é", None), (4, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    found = Counter(tuple(r) for r in count_tokens(docs, MODEL, limit=1).collect())
    tokens = {text: len(library.encode(text or "")) for _, text, _ in rows}
    assert found == Counter((i, len((text or "").encode()), tokens[text], tokens[text] > 1) for i, text, _ in rows)
    assert count_tokens(docs.limit(0), MODEL).count() == 0

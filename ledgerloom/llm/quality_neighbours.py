"""Score the quality of documents by the labels of their nearest labelled neighbours.

A document is described by how often it has each pattern of three kinds of
character, and at what distances its words come back.  A singular value
decomposition of these counts over labelled examples gives a small space in
which documents of one kind lie close together.  The examples' vectors are sent
to all tasks, where every document is compared with every example by blocks of
matrix products; the nearest ones vote, weighted by their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import TextSlice, by_batches, slices, words_of

# Kinds of byte: vowel, other small letter, capital, digit, blank, line end, sentence mark, and so on.
_KINDS = [b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:", b"!?", b"'\"()-", b"#*$%&|<>"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _k
_KIND[128:] = len(_KINDS) + 1
_N = len(_KINDS) + 2
_PATTERNS = _N**3
_DISTANCES = 16
TERMS = _PATTERNS + _DISTANCES


def term_counts(texts: TextSlice) -> np.ndarray:
    """Counts of each term, one row per text."""
    kind, starts = _KIND[texts.data], texts.starts
    counts = np.zeros((len(texts), TERMS), np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    if len(kind) > 2:
        pattern = (kind[:-2] * _N + kind[1:-1]) * _N + kind[2:]
        whole = owner[:-2] == owner[2:]
        found = np.bincount(owner[:-2][whole] * _PATTERNS + pattern[whole], minlength=len(texts) * _PATTERNS)
        counts[:, :_PATTERNS] = found.reshape(len(texts), _PATTERNS)
    words = words_of(texts)
    order = np.lexsort((words.hash, words.text))  # keeps the order of equal words
    same = (words.hash[order][1:] == words.hash[order][:-1]) & (words.text[order][1:] == words.text[order][:-1])
    distance = np.minimum(np.log2(np.diff(order)[same]).astype(np.int64), _DISTANCES - 1)
    back = np.bincount(words.text[order][1:][same] * _DISTANCES + distance, minlength=len(texts) * _DISTANCES)
    counts[:, _PATTERNS:] = back.reshape(len(texts), _DISTANCES)
    return counts


@dataclass
class NeighbourModel:
    scale: np.ndarray  # weight of each term
    space: np.ndarray  # terms by dimensions
    vectors: np.ndarray  # examples by dimensions, of length 1
    good: np.ndarray  # label of each example
    nearest: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * self.scale
        vectors = share @ self.space
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the votes for good quality; without a single term, the share among all examples."""
        if not len(self.good):
            return np.full(len(counts), 0.5)
        similar = self.embed(counts) @ self.vectors.T
        k = min(self.nearest, len(self.good))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        vote = np.maximum(np.take_along_axis(similar, near, 1), 0) ** 8 + 1e-9
        score = (vote * self.good[near]).sum(1) / vote.sum(1)
        return np.where(counts.any(1), score, self.good.mean())


def fit_neighbours(docs: DataFrame, labels: DataFrame, examples: int = 3000, dimensions: int = 48, nearest: int = 15) -> NeighbourModel:
    """Fit on at most ``examples`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1); rows with a null are left out.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row.tobytes() for texts in slices(batch.column("text")) for row in term_counts(texts)]
        return pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "counts"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    rows = found.mapInArrow(by_batches(make), "quality int, counts binary").collect()  # at most ``examples`` documents
    rows.sort(key=lambda r: (r.quality, bytes(r.counts)))  # the order in which tasks end must not matter
    good = np.array([r.quality for r in rows], np.float32)
    counts = np.array([np.frombuffer(r.counts, np.float32) for r in rows]).reshape(len(rows), TERMS)
    scale = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    model = NeighbourModel(scale, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), good, nearest)
    if len(rows):
        weighted = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * scale
        basis = np.random.default_rng(0).standard_normal((TERMS, min(dimensions, len(rows)) + 8)).astype(np.float32)
        for _ in range(6):  # subspace iteration finds the leading singular vectors
            basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
        _, _, turn = np.linalg.svd(weighted @ basis, full_matrices=False)
        model.space = (basis @ turn.T)[:, :dimensions].astype(np.float32)
        model.vectors = model.embed(counts)
    return model


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """One row per row of ``docs``: doc_id and score, 0 to 1, higher for better quality.

    A null or empty text gets the share of good examples.  Other columns of
    ``docs`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [sent.value.score(term_counts(texts)) for texts in slices(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(by_batches(make), "doc_id bigint, score double")

"""Grade how toxic documents are with an ordinal regression on words and their beginnings.

Grades are ordered, so one set of weights serves all of them: with s the sum of
the weights of a text's features, the chance that its grade is above k is
sigmoid(s - threshold k).  The expected severity is the sum of these chances.

Documents are graded by passages of similar length, so a long one doesn't gather
features that mean nothing.  The worst passage counts, less the logarithm of the
number of passages: among n of them, one is n times as likely to look toxic by
chance.

Features are whole words, beginnings of several lengths, which cover inflected
forms and compounds, and how many different words of a passage share each
beginning.  Labels only say toxic or not; toxic examples are graded 1 or 2 by the
share of their features that are typical of toxic documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import TO_LOWER, TextSlice, by_batches, mix, running_hash, slices, span_hash, words_of

_PASSAGE = 160  # words at most
_FEATURES = 1 << 31  # so many that long texts rarely meet a feature by chance
_BEGINNINGS = (4, 5, 6, 8, 10, 14)  # bytes
_SHARED_BY = (1, 2, 3, 5, 8)  # different words


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text * _FEATURES + (hashes % np.uint64(_FEATURES)).astype(np.int64)


@dataclass
class Passages:
    """Distinct features of the passages of a slice of texts, in order."""

    features: np.ndarray
    start: np.ndarray  # of each passage in ``features``, and the end of the last one
    first: np.ndarray  # passage with which each text begins, and the number of passages


def passages_of(texts: TextSlice) -> Passages:
    """Each text cut into passages of equal length; a text without words is one passage without features."""
    words = words_of(texts, lower=True)
    parts = np.maximum(-(-words.count // _PASSAGE), 1)
    first = np.append(0, np.cumsum(parts))
    place = np.arange(len(words.text)) - np.repeat(np.cumsum(words.count) - words.count, words.count)
    passage = first[words.text] + place * parts[words.text] // words.count[words.text]
    sums = running_hash(TO_LOWER[texts.data])
    whole, one = np.unique(_keys(passage, words.hash), return_index=True)
    passage, begin, size = passage[one], words.start[one], (words.end - words.start)[one]
    found = [whole]
    for length in _BEGINNINGS:
        long = size >= length
        hashes = span_hash(sums, begin[long], begin[long] + length) + np.uint64(length)
        shared, count = np.unique(_keys(passage[long], mix(hashes)), return_counts=True)
        for least in _SHARED_BY:
            many = shared[count >= least]
            found.append(_keys(many // _FEATURES, mix((many % _FEATURES + least * _FEATURES).astype(np.uint64))))
    both = np.unique(np.concatenate(found))
    return Passages(both % _FEATURES, np.searchsorted(both // _FEATURES, np.arange(first[-1] + 1)), first)


def example_passages(texts: TextSlice) -> list[np.ndarray]:
    """The features of one passage of each text; which one depends on the text alone."""
    found = passages_of(texts)
    size = np.diff(found.start)
    chosen = found.first[:-1] + size[found.first[:-1]] % np.diff(found.first)
    return [found.features[found.start[p] : found.start[p + 1]] for p in chosen]


def _places(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Place of each feature in ``known``, which is ascending, or its length for a feature that isn't there."""
    at = np.searchsorted(known, features)
    return np.where(np.append(known, -1)[at] == features, at, len(known))


@dataclass
class OrdinalModel:
    features: np.ndarray  # ascending; all others weigh nothing
    weights: np.ndarray  # one per feature
    thresholds: np.ndarray  # ascending, one between each two grades

    def chances_above(self, texts: Passages) -> np.ndarray:
        """For each text and each threshold, the chance of a grade above it."""
        weights = np.append(self.weights, 0.0)[_places(self.features, texts.features)]
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        score = np.maximum.reduceat(sums[texts.start[1:]] - sums[texts.start[:-1]], texts.first[:-1])
        score -= np.log(np.diff(texts.first))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_ordinal(features: np.ndarray, start: np.ndarray, grade: np.ndarray, steps: int = 400) -> OrdinalModel:
    """Fit weights and thresholds by gradient descent on the likelihood of the grades, with a small ridge."""
    owner = np.repeat(np.arange(len(grade)), np.diff(start))
    used, column = np.unique(features, return_inverse=True)
    levels = max(int(grade.max(initial=0)), 1)
    weights, cuts = np.zeros(len(used)), np.arange(levels, dtype=float)
    moments = np.zeros((2, len(used) + levels))
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[column], len(grade))
        # above[k] is the chance of a grade over k; the grade's own chance is a difference of two.
        above = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        edge = np.hstack([np.ones((len(grade), 1)), above, np.zeros((len(grade), 1))])
        slope = edge * (1 - edge)
        rows = np.arange(len(grade))
        chance = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-12)
        by_score = -(slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_cut = np.zeros(levels)
        for k in range(levels):
            by_cut[k] = np.sum(np.where(grade == k + 1, slope[:, k + 1] / chance, 0) - np.where(grade == k, slope[:, k + 1] / chance, 0))
        pull = np.concatenate([np.bincount(column, by_score[owner], len(used)), by_cut]) / max(len(grade), 1)
        pull[: len(used)] += 1e-4 * weights
        moments[0] = 0.9 * moments[0] + 0.1 * pull
        moments[1] = 0.99 * moments[1] + 0.01 * pull**2
        change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights -= change[: len(used)]
        cuts = np.maximum.accumulate(cuts - change[len(used) :] + 1e-6 * np.arange(levels))
    return OrdinalModel(used, weights, cuts)


def fit_examples(examples: list[tuple[int, np.ndarray]]) -> OrdinalModel:
    """Fit on pairs of toxic (0 or 1) and the features of a passage.

    Only features that toxic passages have far more often than chance allows are
    used.  Without toxic examples nothing is toxic.
    """
    examples = sorted(examples, key=lambda e: (e[0], e[1].tobytes()))  # the order in which they come must not matter
    toxic, sets = np.array([t for t, _ in examples], bool), [s for _, s in examples]
    size = np.array([max(len(s), 1) for s in sets])
    if not toxic.any():
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.array([20.0, 21.0]))
    known, in_toxic = np.unique(np.concatenate([s for s, bad in zip(sets, toxic, strict=True) if bad]), return_counts=True)
    known, in_toxic = known[in_toxic >= 3], in_toxic[in_toxic >= 3]
    sets = [at[at < len(known)] for at in (_places(known, features) for features in sets)]
    seen = np.bincount(np.concatenate(sets), minlength=len(known))
    rate = toxic.mean()
    telling = in_toxic - seen * rate > 5 * np.sqrt(seen * rate * (1 - rate) + 1e-9)
    sets = [known[at[telling[at]]] for at in sets]
    start = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    share = np.diff(start) / size
    grade = np.where(toxic, 1 + (share > np.median(share[toxic])), 0)
    return fit_ordinal(np.concatenate(sets), start, grade)


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 8000) -> OrdinalModel:
    """Fit on one passage of each of at most ``examples`` labelled documents, chosen by hashes.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are left out.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [passage.astype(np.int32).tobytes() for texts in slices(batch.column("text")) for passage in example_passages(texts)]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "features"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    rows = found.mapInArrow(by_batches(make), "toxic int, features binary").collect()  # at most ``examples`` passages
    return fit_examples([(r.toxic, np.frombuffer(r.features, np.int32)) for r in rows])


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, severity (expected grade, 0 to 2), grade and toxic.

    ``grade`` is the highest grade that is more likely reached than not, and
    ``toxic`` says that it is over 0.  A null or empty text has no features and
    is graded by the thresholds alone.  Other columns of ``docs`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        above = [sent.value.chances_above(passages_of(texts)) for texts in slices(batch.column("text"))]
        above = np.concatenate(above)
        grade = (above >= 0.5).sum(1)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(1)), pa.array(grade, pa.int32())], ["doc_id", "severity", "grade"])

    graded = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(by_batches(make), "doc_id bigint, severity double, grade int")
    return graded.withColumn("toxic", F.col("grade") > 0)


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(batch.schema.get_field_index("text"))
        above = np.concatenate([sent.value.chances_above(passages_of(part))[:, 0] for part in slices(texts)])
        return batch.filter(pa.array(above < 0.5))

    return docs.mapInArrow(by_batches(keep), docs.schema)

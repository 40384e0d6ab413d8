"""Cluster vectors around centroids, exactly and with fewer distances.

Vectors are turned into whole numbers, so distances and means have no rounding
and every run gives the same clusters.

A few fixed vectors serve as pivots.  Ptolemy's inequality holds for any four
points: d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|.  With the
distances of a vector to the pivots stored beside it, each pair of pivots bounds
its distance to every centroid from below, however often the centroids move.
Bounds are lowered by more than rounding can add.  A centroid whose bound is above
a distance already known is out; all others are compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import by_batches
from ledgerloom.sources.storage import scratch_table

_LARGEST = 1 << 24  # of a component, so that squared distances fit a long
_ROUNDING = 2.0**-21  # stored distances are 32-bit, with errors of 2**-24 of their size
_BLOCK = 4096  # vectors compared at a time


def _matrix(column: pa.Array, width: int, kind: str) -> np.ndarray:
    """A column of binary values as a matrix with one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())


def whole_vectors(vectors: DataFrame, scale: int = 64, size: int = 64) -> DataFrame:
    """vec_id and ``vector``: floor(``scale`` * x) of each component, as 32-bit integers in one binary value.

    Rows are left out unless ``embedding`` has exactly ``size`` components, none
    of them null, infinite or NaN.  A component beyond 2**24 after scaling is an
    error.
    """

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole = np.floor(scale * batch.column("embedding").flatten().to_numpy().reshape(-1, size))
        if np.abs(whole).max(initial=0) > _LARGEST:
            raise ValueError(f"components must stay within {_LARGEST // scale} on either side of 0")
        return pa.RecordBatch.from_arrays([batch.column("vec_id"), _rows(whole.astype("<i4"))], ["vec_id", "vector"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    usable = F.coalesce((F.size("embedding") == size) & finite, F.lit(False))
    return rows.filter(usable).mapInArrow(by_batches(make), "vec_id bigint, vector binary")


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices of whole numbers."""
    found = np.zeros((len(x), len(y)), np.int64)
    for k, row in enumerate(y):
        found[:, k] = ((x - row) ** 2).sum(1)
    return found


def _pivots(starts: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows of ``starts``, each as far as can be from those before."""
    chosen = starts[:1]
    while 0 < len(chosen) < n:
        nearest = _distances(starts, chosen).min(1)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, starts[nearest.argmax()]])
    return chosen


class PivotBounds:
    """The nearest of ``centroids``, for vectors with known distances to ``pivots``."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.pairs = list(combinations(range(len(pivots)), 2))
        self.from_pivots = np.sqrt(_distances(pivots, centroids))
        self.between = np.sqrt(_distances(pivots, pivots))

    def lower(self, to_pivots: np.ndarray) -> np.ndarray:
        """For each vector and centroid, a number that their distance is never below."""
        best = np.zeros((len(to_pivots), len(self.centroids)))
        for p, q in self.pairs:
            one = to_pivots[:, p, None] * self.from_pivots[q]
            two = to_pivots[:, q, None] * self.from_pivots[p]
            np.maximum(best, (np.abs(one - two) - _ROUNDING * (one + two)) / self.between[p, q], out=best)
        return best * (1 - _ROUNDING)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smallest of several, and its squared distance."""
        lower, rows = self.lower(to_pivots), np.arange(len(vectors))
        guess = lower.argmin(1)
        exact = np.full(lower.shape, np.iinfo(np.int64).max)
        exact[rows, guess] = ((vectors - self.centroids[guess]) ** 2).sum(1)
        open_ = lower**2 <= exact[rows, guess, None]
        open_[rows, guess] = False
        for k, centroid in enumerate(self.centroids):
            left = np.flatnonzero(open_[:, k])
            exact[left, k] = ((vectors[left] - centroid) ** 2).sum(1)
        found = exact.argmin(1)
        return found, exact[rows, found]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, pivots: int = 4, scale: int = 64, size: int = 64) -> DataFrame:
    """One row per usable row of ``vectors``: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    Which rows are usable, ``whole_vectors`` says.  The first centroids are the
    ``k`` vectors with the smallest SHA-256 of "``seed``:vec_id".  Each round moves
    every centroid to the mean of its vectors, rounded down; one without vectors
    stays.  ``distance`` is squared, and the inertias are its sums over the cluster
    and over all.  ``centroid`` is an array of whole numbers.

    Of equally near centroids the one with the smaller number is taken.  Rows that
    share a vec_id are clustered each on its own.  Rows without one can become
    centroids only if there are too few others.  With fewer than ``k`` vectors each
    is a centroid, and without any the result is empty.  Other columns of
    ``vectors`` are ignored.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale, size)
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(k)
    starts = np.array([np.frombuffer(r.vector, "<i4") for r in first.collect()], np.int64).reshape(-1, size)
    fixed = _pivots(starts, pivots)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = _matrix(batch.column("vector"), size, "<i4").astype(np.int64)
        return pa.RecordBatch.from_arrays([*batch.columns, _rows(np.sqrt(_distances(x, fixed)).astype("<f4"))], ["vec_id", "vector", "to_pivots"])

    measured = scratch_table(whole.mapInArrow(by_batches(measure), "vec_id bigint, vector binary, to_pivots binary"), "vectors")

    def assigned(batch: pa.RecordBatch, bounds: PivotBounds):
        for at in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(at, _BLOCK)
            x = _matrix(part.column("vector"), size, "<i4").astype(np.int64)
            to_pivots = _matrix(part.column("to_pivots"), len(fixed), "<f4").astype(float)
            yield part, x, *bounds.nearest(x, to_pivots)

    def sums(bounds: PivotBounds):
        def run(batches):
            count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
            for batch in batches:
                for _, x, found, _ in assigned(batch, bounds):
                    count += np.bincount(found, minlength=k)
                    np.add.at(total, found, x)
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(k, dtype=np.int32), "n": count, "total": list(total)})

        return run

    centroids = starts
    for _ in range(rounds if len(starts) else 0):
        parts = measured.mapInArrow(sums(PivotBounds(centroids, fixed)), "cluster int, n bigint, total array<bigint>")
        totals = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(size)]
        moved = centroids.copy()
        for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *totals).filter("n > 0").collect():  # one row per centroid
            moved[row.cluster] = [t // row.n for t in row[2:]]
        centroids = moved

    bounds = PivotBounds(centroids, fixed)

    def label(batches):
        for batch in batches:
            for part, _, found, distance in assigned(batch, bounds):
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    labelled = scratch_table(measured.mapInArrow(label, "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = labelled.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))  # one row
    places = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<bigint>")
    return labelled.join(F.broadcast(inertia.join(places, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )

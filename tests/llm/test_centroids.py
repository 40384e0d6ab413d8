"""Clusters against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from ledgerloom.llm.centroids import PivotBounds, _distances, _pivots, cluster_vectors


def plain_clusters(rows: list[tuple], k: int, rounds: int, scale: int, size: int) -> set[tuple]:
    good = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(good, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), np.array(r[1], "<i4").tobytes()))
    centroids, found = [v for _, v in order[:k]], []
    for n in range(rounds + 1):
        distance = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in good]
        found = [(d.index(min(d)), min(d)) for d in distance]
        for c in range(len(centroids) if n < rounds else 0):
            inside = [v for (_, v), (at, _) in zip(good, found, strict=True) if at == c]
            if inside:
                centroids[c] = [sum(column) // len(inside) for column in zip(*inside, strict=True)]
    inertia = [sum(d for at, d in found if at == c) for c in range(len(centroids))]
    return sorted((str(i), at, d, inertia[at], sum(inertia), *centroids[at]) for (i, _), (at, d) in zip(good, found, strict=True))


def clusters(df, **options) -> list[tuple]:
    return sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, *r.centroid) for r in cluster_vectors(df, **options).collect())


def test_clusters_match_a_comparison_with_all_centroids(spark):
    r = np.random.default_rng(3)
    rows = [(i, (r.normal(size=5) + 3 * (i % 4)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(200)]  # one vector, many times
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0, None, 1.0, 1.0, 1.0]), (504, [float("nan")] * 5), (505, [float("inf")] * 5)]
    rows += [(None, [0.5] * 5), (7, [9.0] * 5), (7, [9.0] * 5)]
    df = spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(5)
    for k, rounds in ((6, 3), (1, 1), (9, 0)):
        assert clusters(df, k=k, rounds=rounds, size=5) == plain_clusters(rows, k, rounds, 64, 5)


def test_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert clusters(df, size=2) == plain_clusters(rows, 16, 3, 64, 2)
    assert clusters(df.limit(0), size=2) == []


def test_bounds_never_exceed_distances_and_rule_out_most_centroids():
    r = np.random.default_rng(4)
    homes = r.integers(-500, 500, (16, 8))
    x = np.repeat(homes, 50, 0) + r.integers(-9, 9, (800, 8))
    bounds = PivotBounds(homes, _pivots(homes, 4))
    exact = _distances(x, homes)
    lower = bounds.lower(np.sqrt(_distances(x, _pivots(homes, 4))).astype(np.float32).astype(float))
    assert (lower <= np.sqrt(exact)).all()
    assert (lower**2 > exact.min(1)[:, None]).mean() > 0.8

"""Keyed silver tables: content equals the reference rows, keys are dense, unique and consistent."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerloom.operators.keys import assign_surrogate_keys


def _rows_without(df, key):
    return [tuple(r) for r in df.drop(key).collect()]


def _assert_dense(df, key, start=0):
    n, lo, hi, distinct = df.agg(F.count("*"), F.min(key), F.max(key), F.countDistinct(key)).first()
    assert n == distinct, f"{key} repeats"
    if n:
        assert (lo, hi) == (start + 1, start + n), f"{key} not {start + 1}..{start + n}: {lo}..{hi}"


def test_keys_are_dense_under_any_partitioning(spark):
    # Made-up rows with repeats and NULLs.
    rows = [(i % 7, f"n{i % 5}" if i % 3 else None) for i in range(200)] + [(1, "n1")] * 5
    df = spark.createDataFrame(rows, "a int, b string")
    for shaped in (df.coalesce(1), df.repartition(13), df.repartition(3, "a")):
        keyed = assign_surrogate_keys(shaped, "k", start=100)
        _assert_dense(keyed, "k", start=100)
        assert sorted(map(tuple, keyed.drop("k").collect()), key=str) == sorted(rows, key=str)
        # the keyed rows are fixed once written: reading them twice gives the same keys
        assert sorted(map(tuple, keyed.collect()), key=str) == sorted(map(tuple, keyed.collect()), key=str)
    assert assign_surrogate_keys(df.limit(0), "k").count() == 0

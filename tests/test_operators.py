"""Operators: size-checked broadcast, partition spreading, profiles and checks on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerloom.operators.joins import broadcast_if_small, estimated_row_bytes, fan_out_join
from ledgerloom.operators.partitioning import spread_rows


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_broadcast_only_under_both_bounds(spark):
    df = spark.createDataFrame([(i, f"s{i}") for i in range(10)], "a int, b string")
    assert estimated_row_bytes(df) == 24
    assert _hinted(broadcast_if_small(df))
    assert not _hinted(broadcast_if_small(df, max_rows=5))
    assert not _hinted(broadcast_if_small(df, max_bytes=100))


def test_spread_rows_only_when_too_few_partitions(spark):
    one = spark.range(100).coalesce(1)
    assert spread_rows(one, 8).rdd.getNumPartitions() == 8
    wide = spark.range(0, 100, 1, 16)
    assert spread_rows(wide, 8) is wide
    assert sorted(r.id for r in spread_rows(one, 8).collect()) == list(range(100))


def test_country_file_reader(spark):
    import json
    import os
    import tempfile

    from ledgerloom.sources.countries import read_country_file

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up service response: keys in any order, a missing name, a code that looks like a NULL marker.
    records = [{"cca2": "NA", "region": "Africa", "name": {"common": "Nalia", "official": "Republic of Nalia"}, "cca3": "NAL"},
               {"region": None, "cca3": "XXX", "cca2": "XX"}]
    with open(os.path.join(folder, "countries.json"), "w", encoding="utf-8") as fh:
        json.dump(records, fh, indent=2)
    rows = sorted(tuple(r) for r in read_country_file(spark, folder).select("cca2", "name.common", "region").collect())
    assert rows == [("NA", "Nalia", "Africa"), ("XX", None, None)]


def test_fan_out_join_splits_a_busy_key(spark):
    # Nearly all of the 20,200 result rows belong to one key.
    rows = spark.range(1000).selectExpr("if(id < 400, 1, id) key", "id line")
    lookup = spark.range(50).selectExpr("1 key", "id place").union(spark.range(400, 600).selectExpr("id key", "id place"))
    found = fan_out_join(rows, lookup, "key", rows_per_task=500, max_rows=10)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(lookup, "key").collect()))
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 20_200 and max(tasks) < 20_200 / 4

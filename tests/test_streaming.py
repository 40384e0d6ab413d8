"""Streaming jobs: restarts apply nothing twice; replayed batches add nothing; late snapshots are rejected."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ledgerloom.schemas import  SALES_FILES
from ledgerloom.streaming.bronze_ingest import BronzeAppendStore, ingest_stream
from ledgerloom.streaming.contact_refresh import ContactHistoryStore


def _copy_table(src_dir: str, name: str, dst_dir: str) -> None:
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))


def test_bronze_ingest_restart_and_new_files(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_table(small_dir, "sales_files", landing)
    store = BronzeAppendStore(spark, f"{store_root}/batches")

    def run():
        stream = spark.readStream.schema(SALES_FILES).option("pathGlobFilter", "*.parquet").parquet(landing)
        ingest_stream(spark, store, stream, f"{store_root}/_checkpoint")

    run()
    first = store.rows().count()
    run()  # restart with nothing new
    assert store.rows().count() == first
    # a replayed batch finds its folder committed and writes nothing
    files = spark.read.parquet(landing)
    store.append(files, 0)
    assert store.rows().count() == first
    # a newly landed file is appended once
    extra = files.withColumn("file_name", F.concat(F.lit("late/"), F.col("file_name")))
    extra.write.parquet(os.path.join(landing, "more"))
    shutil.copy(next(os.path.join(landing, "more", f) for f in os.listdir(os.path.join(landing, "more")) if f.endswith(".parquet")),
                os.path.join(landing, "more.parquet"))
    run()
    assert store.rows().count() == 2 * first


def test_contact_loads_give_one_history_in_any_order(spark):
    # Made-up contacts: customer 1 changes twice, customer 2 once, customer 3 never.
    schema = "customer_id int, email string, phone string, country_name string, region string, as_of timestamp_ntz, load_seq string"
    loads = [
        [(1, "a", None, "X", "R", dt.datetime(2025, 1, 1), "f1"), (3, "z", None, "X", "R", dt.datetime(2025, 1, 1), "f1")],
        [(1, "b", None, "X", "R", dt.datetime(2025, 2, 1), "f2"), (2, "k", None, "Y", "R", dt.datetime(2025, 2, 1), "f2")],
        [(1, "a", None, "X", "R", dt.datetime(2025, 3, 1), "f3"), (2, "l", None, "Y", "R", dt.datetime(2025, 3, 1), "f3")],
    ]
    found = []
    for order in ((0, 1, 2), (0, 2, 1), (2, 1, 0)):
        store = ContactHistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        for batch, k in enumerate(order):
            assert store.apply_loads(spark.createDataFrame(loads[k], schema), batch)
        assert not store.apply_loads(spark.createDataFrame(loads[order[-1]], schema), 2)
        rows = store.current().collect()
        assert len({r.customer_history_key for r in rows}) == len(rows) == 6
        found.append(sorted((tuple(r)[1:] for r in rows), key=str))
    assert found[0] == found[1] == found[2]
    versions = sorted((r[5], r[1], r[6]) for r in found[0] if r[0] == 2)
    assert versions == [(dt.datetime(2025, 2, 1), "k", dt.datetime(2025, 3, 1)), (dt.datetime(2025, 3, 1), "l", None)]

"""Numbered lines of real files, and rejected snapshot files, on made-up input."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from ledgerloom.sources.landed_files import landed_csv_lines, landed_lines
from ledgerloom.streaming.gdp_rejections import RejectionStore, follow_snapshot_files


def test_lines_are_numbered_across_the_blocks_of_a_file(spark):
    rng = random.Random(1)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "2025-01/big file+50%é.csv": "".join(f"{i},{'x' * rng.randrange(80)}\n" for i in range(5000)),
        "2025-01/odd.csv": "﻿head\r\n\na\rb\n\n same \n same \r\nno end",
        "2025-02/sub/one.csv": "only a header\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000b")
        found = landed_lines(spark, folder)
        rows = {(r.file_name, r.line_no): r.text for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {}
    for name, text in files.items():
        lines = text.removeprefix("﻿").split("\n")
        expected |= {(name, n): line for n, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)}
    assert rows == expected
    assert landed_csv_lines(spark, folder).count() == sum(n > 1 for _, n in expected)


def test_rejections_do_not_depend_on_batches(spark):
    rng, start = random.Random(2), dt.datetime(2025, 1, 1)
    hours = lambda n: start + dt.timedelta(hours=n)
    files = [(i, hours(rng.randrange(200)), hours(rng.randrange(200)), [("A", "IMF", 2025, None)] * (i % 3) if i % 7 else None) for i in range(60)]
    expected, latest = [], None
    for i, landed, snapshot, rows in sorted(files, key=lambda f: (f[1], f[0])):
        if latest and snapshot < latest:
            expected.append((i, snapshot, latest, len(rows or []), landed))
        latest = max(latest or snapshot, snapshot)

    schema = "file_id bigint, landed_at timestamp_ntz, snapshot_at timestamp_ntz, rows array<struct<Country:string,Source:string,Data_Year:int,GDP_Value:double>>"
    for cut in (60, 20, 7):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        store = RejectionStore(spark, f"{folder}/store")
        for at in range(0, 60, cut):
            spark.createDataFrame(files[at : at + cut], schema).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
            stream = lambda: spark.readStream.schema(schema).parquet(f"{folder}/landing")
            follow_snapshot_files(store, stream(), f"{folder}/checkpoint")
        follow_snapshot_files(store, stream(), f"{folder}/checkpoint")  # a restart with nothing new
        store.add(spark.createDataFrame(files, schema), 0)  # a replayed batch
        assert sorted(map(tuple, store.rejections().collect())) == sorted(expected)

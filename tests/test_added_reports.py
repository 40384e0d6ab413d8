"""Reports added beside the warehouse jobs, checked against plain-Python versions."""

from __future__ import annotations

import re

from ledgerloom.jobs import gdp_pages
from ledgerloom.sources import html_tables
from ledgerloom.sources.tables import read_table

TRACKED = ("email", "phone", "country_name", "region")


def test_gdp_header_years(spark, small_dir):
    expected = []
    for r in read_table(spark, small_dir, "gdp_pages").collect():
        tables = html_tables.parse_page(r.html).tables
        years = {"IMF": None, "WB": None, "UN": None}
        other = 0
        if len(tables) > 2:
            header = [(v or "").strip() for v in html_tables.grid(tables[2])[0]]
            for h in dict.fromkeys(header):
                if "Country" in h:
                    continue
                m = re.search(r"[0-9]{4}", h)
                src = next((c for n, c in (("IMF", "IMF"), ("World Bank", "WB"), ("United Nations", "UN")) if n in h), None)
                if m and src:
                    y = int(m.group(0))
                    years[src] = y if years[src] is None else min(years[src], y)
                else:
                    other += 1
        expected.append((r.page_id, r.fetched_at, years["IMF"], years["WB"], years["UN"], other))
    got = [tuple(r) for r in gdp_pages.gdp_header_years(spark, small_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_gdp_stale_snapshots_on_made_up_tables(spark, small_dir):
    import datetime as dt
    import os
    import shutil
    import tempfile

    from pyspark.sql import functions as F

    from ledgerloom.jobs import gdp_history

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(small_dir, "gdp_history.parquet"), os.path.join(folder, "gdp_history.parquet"))
    history = spark.read.parquet(os.path.join(folder, "gdp_history.parquet"))
    last = history.agg(F.max("ValidFrom")).first()[0]
    # Made-up staging: one snapshot a day before the last merge, one after.
    old, new = last - dt.timedelta(days=1), last + dt.timedelta(days=1)
    staging = spark.createDataFrame(
        [(old, "A", "IMF", 2024, 1.0), (old, "B", "IMF", 2024, 2.0), (new, "A", "IMF", 2024, 3.0)],
        "staged_at timestamp_ntz, Country string, Source string, Data_Year int, GDP_Value double",
    )
    staging.coalesce(1).write.parquet(os.path.join(folder, "gdp_staging.parquet"))
    got = [tuple(r) for r in gdp_history.gdp_stale_snapshots(spark, folder).collect()]
    assert got == [(old, 2, last)]

"""Rules that once lost or doubled rows: old and split snapshots, wide cells, stray columns."""

from __future__ import annotations

import datetime as dt
from ledgerloom.sources.html_tables import table_cells

NEW, OLD = dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 1)


def _snapshot(spark, *rows):
    return spark.createDataFrame(rows, "Country string, Source string, Data_Year int, GDP_Value double")


def _current(store):
    return {(r.Country, r.GDP_Value) for r in store.current().filter("IsCurrent").collect()}


def test_spans_are_not_cut(spark):
    rows = "".join(f"<tr><td>{k}</td></tr>" for k in range(1499))
    html = f"<table><tr><td rowspan=1500>x</td><td>first</td></tr>{rows}</table>"
    cells = table_cells(spark.createDataFrame([(1, html)], "page_id bigint, html string"))
    assert cells.filter("value = 'x'").count() == 1500

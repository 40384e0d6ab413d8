"""Web-page tables: hand-built pages with spans, missing end tags, scripts and entities."""

from __future__ import annotations

import re

from ledgerloom.jobs import gdp_pages
from ledgerloom.schemas import GDP_PAGES
from ledgerloom.sources import html_tables
from ledgerloom.sources.tables import read_table

# A made-up page: a script holding table markup, an infobox, a nested table,
# spans, a cell without its end tag, entities and a footer item.
PAGE = """<html><head><script>var t = '<table><tr><td>x</td></tr></table>';</script>
<style>table{}</style></head><body>
<table class="infobox"><tr><th>Subject</th><td>Output &amp; more</td></tr></table>
<table class="wikitable"><tr><th>A</th><th>B</th></tr>
<tr><td rowspan="2"> r1 </td><td>one<table><tr><td>inner</td></tr></table></td></tr>
<tr><td>two</td></tr></table>
<table class="wikitable sortable"><thead><tr><th>Country/Territory</th><th>IMF<sup>[1]</sup> (2024)</th>
<th>World Bank (2023)</th><th>United Nations (2022)[2]</th><th>Notes</th></tr></thead>
<tr><td>&nbsp;Alpha<sup>[n 1]</sup></td><td>1,234 (2023)</td><td colspan="2">&#8212;</td><td></td></tr>
<tr><td>Beta</td><td><style>.s{}</style>-5<td>N/A</td><td>12d</td><td>x</td></tr>
<tr><td>World</td><td>1e3</td><td> </td><td>(123)</td><td></td></tr>
</table>
<ul><li id="footer-info-lastmod"> Edited <b>today</b>&#160;(UTC).</li><li>other</li></ul>
</body></html>"""


def _pages(spark, html=PAGE):
    return spark.createDataFrame([(1, "u", None, html), (2, "v", None, "<p>no tables</p>")], GDP_PAGES)


def test_table_count_ignores_script_text(spark):
    got = {r.page_id: r.n_tables for r in html_tables.table_counts(_pages(spark)).collect()}
    assert got == {1: 4, 2: 0}


def test_cells_expand_spans_and_close_missing_tags(spark):
    cells = {(r.table_idx, r.row_idx, r.col_idx): (r.header, r.value) for r in html_tables.table_cells(_pages(spark)).collect()
             if r.page_id == 1}
    assert cells[(0, 0, 1)] == ("Output & more", "Output & more")
    assert cells[(1, 1, 0)] == ("A", "r1") and cells[(1, 2, 0)] == ("A", "r1")   # rowspan fills the row below
    assert cells[(1, 2, 1)] == ("B", "two")
    assert cells[(1, 1, 1)] == ("B", "oneinner")                                   # nested text belongs to the cell
    assert cells[(2, 0, 0)] == ("inner", "inner")                                  # the nested table is table 2
    assert cells[(3, 1, 2)][1] == "—" and cells[(3, 1, 3)][1] == "—"                 # colspan fills two columns
    assert cells[(3, 2, 1)][1] == "-5" and cells[(3, 2, 2)][1] == "N/A"             # style text excluded; missing </td>
    assert cells[(3, 1, 0)] == ("Country/Territory", "Alpha[n 1]")


def test_first_wikitable_rows_strip_each_text_node(spark):
    rows = {r.row_idx: r.cells for r in html_tables.first_table_rows(_pages(spark)).collect()}
    assert rows[0] == ["A", "B"] and rows[1] == ["r1", "oneinner"] and rows[2] == ["two"]


def test_footer_text_is_full_and_unstripped(spark):
    got = {r.page_id: r.text for r in html_tables.element_text(_pages(spark), "li", "footer-info-lastmod").collect()}
    assert got == {1: " Edited today (UTC).", 2: None}


def _python_clean_value(v):
    """The value rules written in plain Python: footnotes, year notes, commas, placeholders, number."""
    s = re.sub(r"\[.*?\]", "", v)
    s = re.sub(r"\(.*?\)", "", s).replace(",", "").strip()
    if s.startswith("—") or s in ("N/A", "-") or s.strip() == "":
        return None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def _python_header(h):
    if "Country" in h:
        return ("Country", None, None)
    m = re.search(r"[0-9]{4}", h)
    for name, code in (("IMF", "IMF"), ("World Bank", "WB"), ("United Nations", "UN")):
        if name in h and m:
            return ("GDP", code, int(m.group(0)))
    return (h, None, None)


def test_long_extract_equals_python_rules_on_pages(spark, small_dir):
    """Same parser, but header mapping and value cleaning re-done in plain Python."""
    pages = read_table(spark, small_dir, "gdp_pages")
    expected = []
    for r in pages.collect():
        tables = html_tables.parse_page(r.html).tables
        if len(tables) < 3:
            continue
        grid = html_tables.grid(tables[2])
        header = [_python_header((v or "").strip()) for v in grid[0]]
        country_col = next((i for i, h in enumerate(header) if h[0] == "Country"), None)
        for row in grid[1:]:
            country = None
            if country_col is not None and country_col < len(row) and row[country_col] is not None:
                country = re.sub(r"\[.*?\]", "", row[country_col].strip()).strip()
            for i, (kind, src, year) in enumerate(header):
                if kind != "GDP" or i >= len(row) or row[i] is None:
                    continue
                v = _python_clean_value(row[i].strip())
                if v is not None:
                    expected.append((r.page_id, country, src, year, v))
    got = [tuple(x) for x in gdp_pages.gdp_long_extract(spark, small_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

"""Tables and elements of landed web pages, extracted on the executors.

Pages are rows of a DataFrame (page_id, html).  Each page is parsed once per
task with the standard library's ``html.parser`` inside ``mapInPandas``, and
only cell texts and positions leave Python; footnote removal, number parsing,
renaming and reshaping happen afterwards in native Spark expressions.

Parsing rules: text inside ``script`` and ``style`` is never markup and never
cell text; entities are decoded; a missing ``</td>``/``</th>`` ends at the next
cell, row or table, a missing ``</tr>`` at the next row or table; a table inside
a cell is a table of its own (its text also belongs to the enclosing cell).
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

_RAW_TEXT = {"script", "style"}


def _span(attrs: dict, name: str) -> int:
    try:
        return max(1, int(str(attrs.get(name) or "1").strip()))
    except ValueError:
        return 1


class _Cell:
    __slots__ = ("parts", "colspan", "rowspan")

    def __init__(self, colspan: int, rowspan: int):
        self.parts: list[str] = []
        self.colspan = colspan
        self.rowspan = rowspan

    @property
    def text(self) -> str:
        return "".join(self.parts)


class _Table:
    __slots__ = ("classes", "rows", "row", "cell")

    def __init__(self, classes: list[str]):
        self.classes = classes
        self.rows: list[list[_Cell]] = []
        self.row: list[_Cell] | None = None
        self.cell: _Cell | None = None

    def close_cell(self):
        self.cell = None

    def close_row(self):
        self.cell = None
        if self.row:
            self.rows.append(self.row)
        self.row = None


class PageParser(HTMLParser):
    """Collects every table (rows of cells) and the text of one element chosen by tag and id."""

    def __init__(self, element_tag: str | None = None, element_id: str | None = None):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self._open: list[_Table] = []
        self._raw_depth = 0
        self._want = (element_tag, element_id)
        self.element_text: str | None = None
        self._element_parts: list[str] | None = None
        self._element_depth = 0

    # -- tags ---------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self._raw_depth += 1
            return
        a = dict(attrs)
        self._track_element_start(tag, a)
        if tag == "table":
            t = _Table((a.get("class") or "").split())
            self.tables.append(t)
            self._open.append(t)
            return
        if not self._open:
            return
        t = self._open[-1]
        if tag == "tr":
            t.close_row()
            t.row = []
        elif tag in ("td", "th"):
            if t.row is None:
                t.row = []
            t.cell = _Cell(_span(a, "colspan"), _span(a, "rowspan"))
            t.row.append(t.cell)

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self._raw_depth = max(0, self._raw_depth - 1)
            return
        self._track_element_end(tag)
        if not self._open:
            return
        t = self._open[-1]
        if tag == "table":
            t.close_row()
            self._open.pop()
        elif tag == "tr":
            t.close_row()
        elif tag in ("td", "th"):
            t.close_cell()

    def handle_data(self, data):
        if self._raw_depth:
            return
        if self._element_parts is not None:
            self._element_parts.append(data)
        for t in self._open:
            if t.cell is not None:
                t.cell.parts.append(data)

    # -- one element's text -----------------------------------------------------
    def _track_element_start(self, tag, attrs):
        want_tag, want_id = self._want
        if want_tag is None:
            return
        if self._element_parts is not None:
            if tag == want_tag:
                if self._element_depth == 0:  # a sibling start closes an unclosed element
                    self._finish_element()
                    return
                self._element_depth += 1
            elif tag in ("ul", "ol"):
                self._element_depth += 1
            return
        if self.element_text is None and tag == want_tag and attrs.get("id") == want_id:
            self._element_parts = []
            self._element_depth = 0

    def _track_element_end(self, tag):
        if self._element_parts is None:
            return
        want_tag = self._want[0]
        if tag == want_tag or tag in ("ul", "ol"):
            if self._element_depth == 0:
                self._finish_element()
            else:
                self._element_depth -= 1

    def _finish_element(self):
        self.element_text = "".join(self._element_parts or [])
        self._element_parts = None

    def close(self):
        super().close()
        if self._element_parts is not None:
            self._finish_element()
        for t in reversed(self._open):
            t.close_row()
        self._open = []


def parse_page(html: str | None, element_tag: str | None = None, element_id: str | None = None) -> PageParser:
    p = PageParser(element_tag, element_id)
    if html:
        p.feed(html)
    p.close()
    return p


def grid(table: _Table) -> list[list[str | None]]:
    """Expand colspan/rowspan into a rectangular-per-row grid of raw cell texts."""
    out: list[dict[int, str]] = [dict() for _ in table.rows]
    for r, row in enumerate(table.rows):
        c = 0
        for cell in row:
            while c in out[r]:
                c += 1
            for dr in range(cell.rowspan):
                if r + dr >= len(out):
                    break
                for dc in range(cell.colspan):
                    out[r + dr].setdefault(c + dc, cell.text)
            c += cell.colspan
    return [[g.get(i) for i in range(max(g) + 1)] if g else [] for g in out]


def _strip(s: str | None) -> str | None:
    return None if s is None else s.strip()


# -- mapInPandas bodies ---------------------------------------------------------

CELLS_SCHEMA = "page_id bigint, table_idx int, row_idx int, col_idx int, header string, value string"
COUNT_SCHEMA = "page_id bigint, n_tables int"
ROWS_SCHEMA = "page_id bigint, row_idx int, cells array<string>"
ELEMENT_SCHEMA = "page_id bigint, text string"


def _cells_of(batches, only_table: int | None):
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            tables = parse_page(html).tables
            picked = enumerate(tables) if only_table is None else (
                [(only_table, tables[only_table])] if 0 <= only_table < len(tables) else []
            )
            for t_idx, table in picked:
                g = grid(table)
                header = [_strip(v) for v in g[0]] if g else []
                for r_idx, row in enumerate(g):
                    for c_idx, raw in enumerate(row):
                        if raw is None:
                            continue
                        h = header[c_idx] if c_idx < len(header) else None
                        out.append((page_id, t_idx, r_idx, c_idx, h, raw.strip()))
        yield pd.DataFrame(out, columns=["page_id", "table_idx", "row_idx", "col_idx", "header", "value"])


def table_cells(pages: DataFrame, table_index: int | None = None) -> DataFrame:
    """Every table of every page as long cells (grid-expanded), or only the table at ``table_index``."""
    return pages.select("page_id", "html").mapInPandas(
        lambda it: _cells_of(it, table_index), CELLS_SCHEMA
    )


def _counts(batches):
    for pdf in batches:
        n = [len(parse_page(h).tables) for h in pdf["html"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "n_tables": pd.Series(n, dtype="int32")})


def table_counts(pages: DataFrame) -> DataFrame:
    """Number of table elements per page, nested ones included."""
    return pages.select("page_id", "html").mapInPandas(_counts, COUNT_SCHEMA)


def _first_rows(batches, css_class: str):
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            table = next((t for t in parse_page(html).tables if css_class in t.classes), None)
            if table is None:
                continue
            for r_idx, row in enumerate(table.rows):
                out.append((page_id, r_idx, ["".join(p.strip() for p in cell.parts) for cell in row]))
        yield pd.DataFrame(out, columns=["page_id", "row_idx", "cells"])


def first_table_rows(pages: DataFrame, css_class: str = "wikitable") -> DataFrame:
    """Rows of the first table whose class has ``css_class``: each cell's text nodes stripped and joined."""
    return pages.select("page_id", "html").mapInPandas(
        lambda it: _first_rows(it, css_class), ROWS_SCHEMA
    )


def _element_texts(batches, tag: str, element_id: str):
    for pdf in batches:
        texts = [parse_page(h, tag, element_id).element_text for h in pdf["html"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "text": pd.Series(texts, dtype="object")})


def element_text(pages: DataFrame, tag: str, element_id: str) -> DataFrame:
    """Full text of the first element with this tag and id per page (NULL when absent)."""
    return pages.select("page_id", "html").mapInPandas(
        lambda it: _element_texts(it, tag, element_id), ELEMENT_SCHEMA
    )

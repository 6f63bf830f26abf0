"""Tables inside landed HTML pages.

Each page is parsed where it lies, in Arrow batches: the first ``<table>`` becomes a grid in
which a cell that spans several rows or columns fills all its places.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_COLUMNS = 1000  # a cell spans at most so many columns, as browsers have it
TEXTS = T.ArrayType(T.StringType())
GRID = T.StructType().add("names", TEXTS).add("rows", T.ArrayType(
    T.StructType().add("is_header", T.BooleanType()).add("cells", TEXTS)))


class _FirstTable(HTMLParser):
    """Collects the first table's rows of cells: (is header, rows spanned, columns spanned, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth, self.done = 0, False
        self.rows: list[list[list]] = []
        self.cell: list | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        if self.depth != 1:  # a table inside a cell only adds text
            return
        if tag == "tr":
            self.rows.append([])
            self.cell = None
        elif tag in ("td", "th"):
            spans = {name: int(value) for name, value in attrs if value and value.isdecimal()}
            self.cell = [tag == "th", spans.get("rowspan", 1), min(spans.get("colspan", 1) or 1, MOST_COLUMNS), ""]
            if not self.rows:
                self.rows.append([])
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.done or not self.depth
        elif tag in ("td", "th", "tr") and self.depth == 1:
            self.cell = None

    def handle_data(self, data: str) -> None:
        if self.cell is not None and not self.done:
            self.cell[3] += data


def unique_names(names: list[str]) -> list[str]:
    """Names in order, later repeats numbered: ``price``, ``price_2``."""
    taken = set(names)
    out: list[str] = []
    for name in names:
        new, number = name, 2
        while new in out or (new != name and new in taken):
            new, number = f"{name}_{number}", number + 1
        out.append(new)
    return out


def first_table(html: str | None) -> dict | None:
    """The first table's column names and rows; None for a page without a table."""
    parser = _FirstTable()
    parser.feed(html or "")
    parser.close()
    if not parser.rows:
        return None
    rows, below = [], {}  # below: column -> (rows still covered, text, is header)
    for number, source in enumerate(parser.rows):
        cells, headers = [], []

        def place(text: str, header: bool, to_come: int) -> None:
            if to_come:
                below[len(cells)] = (to_come, text, header)
            cells.append(text)
            headers.append(header)

        def from_above() -> None:
            while len(cells) in below:
                left, text, header = below.pop(len(cells))
                place(text, header, left - 1)

        for header, down, across, text in source:
            from_above()
            for _ in range(across):
                place(text.strip(), header, (down or len(parser.rows) - number) - 1)
        from_above()
        rows.append({"is_header": bool(headers) and all(headers), "cells": cells})
    names = next((row["cells"] for row in rows if row["is_header"]), [])
    widest = max(len(row["cells"]) for row in rows)
    names = names + [f"column_{i + 1}" for i in range(len(names), widest)]
    return {"names": unique_names(names), "rows": rows}


@F.pandas_udf(GRID)
def _grids(pages: pd.Series) -> pd.DataFrame:
    found = [first_table(page) or {"names": None, "rows": None} for page in pages]
    return pd.DataFrame(found, columns=["names", "rows"])


def extract_first_table(pages: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """One row per table row of each page's first table.

    Returns ``row_index`` (0-based, headers included), ``is_header`` (all cells are headers),
    ``cells`` (texts without white space around them) and ``names``: the page's first header row,
    repeated names numbered, columns without a name called by their place.
    """
    grids = pages.select(*keep, _grids(F.col(html_col)).alias("grid"))
    return grids.select(*keep, "grid.names", F.posexplode("grid.rows").alias("row_index", "row")).select(
        *keep, F.col("row_index").cast("int"), "row.is_header", "row.cells", "names")


def rows_as_records(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Every data row as a ``map<name, text>``."""
    record = F.map_from_arrays(F.slice("names", 1, F.size("cells")), F.col("cells"))
    return rows.where("NOT is_header").select(*keep, "row_index", record.alias("record"))

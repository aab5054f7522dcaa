"""Files of mixed formats to grids of text, with unreadable files set aside.

A grid is one sheet of a workbook or one CSV file: an array of rows, each an
array of texts, null where a cell is empty. Every file is decoded by itself
inside a task. A file that cannot be read gives one row with the reason, so
one broken delivery never stops a load of thousands.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.names import strip_whitespace
from civicpanel.sources.workbook import workbook_cells

GRIDS = "file string, sheet int, grid array<array<string>>, problem string"
UNREADABLE = (zipfile.BadZipFile, ET.ParseError, UnicodeDecodeError, csv.Error, KeyError, IndexError, ValueError,
              AttributeError, EOFError, zlib.error)


def workbook_grids(name: str, content: bytes) -> list[list[list[str | None]]]:
    """The sheets of a workbook in order; a sheet without cells is an empty grid."""
    sheets: dict[int, dict[int, dict[int, str]]] = {}
    for _, sheet, _, row, col, value in workbook_cells(name, content):
        sheets.setdefault(sheet, {}).setdefault(row, {})[col] = value
    return [[[row.get(c) for c in range(max(row) + 1)] for _, row in sorted(sheets.get(s, {}).items())]
            for s in range(max(sheets, default=-1) + 1)]


def text_grid(content: bytes, encoding: str) -> list[list[str | None]]:
    return [[value or None for value in row] for row in csv.reader(io.StringIO(content.decode(encoding), newline=""))]


def read_grids(files: DataFrame, encoding: str = "utf-8-sig") -> DataFrame:
    """``(file, sheet, grid, problem)`` of every sheet in ``files (file, content)``.

    Names ending in ``.xlsx`` are workbooks, those in ``.csv`` are texts in
    ``encoding``. A file that cannot be read, of another format or without
    content gives one row that has just its name and a ``problem``.
    """
    def decode(batches):
        for pdf in batches:
            rows = []
            for name, content in zip(pdf["file"], pdf["content"]):
                try:
                    if content is None:
                        raise ValueError("no content")
                    if name.lower().endswith(".xlsx"):
                        grids = workbook_grids(name, bytes(content))
                    elif name.lower().endswith(".csv"):
                        grids = [text_grid(bytes(content), encoding)]
                    else:
                        raise ValueError("unknown format")
                    rows += [(name, sheet, grid, None) for sheet, grid in enumerate(grids)]
                except UNREADABLE as problem:
                    rows.append((name, None, None, f"{type(problem).__name__}: {problem}"))
            yield pd.DataFrame(rows, columns=["file", "sheet", "grid", "problem"]).astype({"sheet": "Int32"})

    return files.filter("file is not null").select("file", "content").mapInPandas(decode, GRIDS)


def indicator_values(grids: DataFrame, corner: str, labels: Sequence[str]) -> DataFrame:
    """``(file, sheet, region, label, value)`` of grids with one indicator per row and regions across.

    The first row that starts with ``corner`` names the regions; of the rows
    after it those that start with one of ``labels`` are read. White space in
    first cells is ignored. Works inside each grid, without a shuffle.
    """
    def first_cell(row: Column) -> Column:
        return strip_whitespace(F.try_element_at(row, F.lit(1)))

    header = F.array_position(F.transform("grid", lambda row: first_cell(row).eqNullSafe(F.lit(corner))), True)
    body = (grids.withColumn("_header", header.cast("int")).filter(F.col("_header") > 0)
            .select("file", "sheet", F.get("grid", F.col("_header") - 1).alias("_regions"),
                    F.explode(F.expr("slice(grid, _header + 1, greatest(size(grid) - _header, 0))")).alias("_row"))
            .withColumn("label", first_cell(F.col("_row"))).filter(F.col("label").isin(*labels)))
    return (body.select("file", "sheet", "label", "_row", F.posexplode("_regions").alias("_at", "region"))
            .filter((F.col("_at") > 0) & F.col("region").isNotNull())
            .select("file", "sheet", "region", "label", F.try_element_at("_row", F.col("_at") + 1).alias("value")))

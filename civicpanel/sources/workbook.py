"""Spreadsheet workbooks (.xlsx) to the cell table, one task per file.

An .xlsx file is a zip of XML parts: ``xl/workbook.xml`` lists the sheets,
``xl/_rels/workbook.xml.rels`` maps them to ``xl/worksheets/*.xml``, and cell
text is inline or an index into ``xl/sharedStrings.xml``. Files are read with
``binaryFile`` and decoded inside ``mapInPandas`` with the standard library,
so many workbooks are read in parallel and only cells leave the tasks.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELLS_SCHEMA = "file string, sheet_idx int, sheet string, row int, col int, value string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    """Spreadsheet column letters to a 0-based index (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(name: str, content: bytes) -> list[tuple]:
    """Non-empty cells of one workbook as ``(file, sheet_idx, sheet, row, col, value)``."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for idx, sheet in enumerate(book.find("m:sheets", _NS).findall("m:sheet", _NS)):
            part = target[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            part = part if part.startswith("xl/") else posixpath.normpath(posixpath.join("xl", part))
            root = ET.fromstring(z.read(part))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    value = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else ""
                elif kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif v is not None:
                    value = v.text or ""
                else:
                    continue
                if value == "":
                    continue
                out.append((name, idx, sheet.get("name"), int(m.group(2)) - 1, column_index(m.group(1)), value))
    return out


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Cells of every workbook in a ``binaryFile``-shaped frame (``path``, ``content``)."""

    def decode(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows += workbook_cells(posixpath.basename(path), bytes(content))
            yield pd.DataFrame(rows, columns=["file", "sheet_idx", "sheet", "row", "col", "value"])

    return files.select("path", "content").mapInPandas(decode, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Read every workbook of ``folder`` matching ``pattern`` into the cell table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return parse_workbooks(files)

"""Statistical report workbooks as a cell table.

Workbooks arrive as one row per non-empty cell ``(file, sheet_idx, sheet,
row, col, value)``; every layout operation here is a filter, join or pivot
over that table, so many files are reshaped in one distributed plan instead
of file by file.

Two layouts recur:

* *region files*: row 1 holds headers (column 0 ``地區`` or ``縣市``), then one
  row per region with its label in column 0, then a note row ``資料來源：…``;
* *indicator files*: row 1 holds region names across (column 0 ``項目``),
  then one indicator per row with its label in column 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.codes import roc_year_of
from civicpanel.functions.names import strip_whitespace

NOTE_PREFIX = "資料來源"          # first word of the note row closing a region table
REGION_HEADERS = ("地區", "縣市")  # column-0 header of region files
TOTAL_LABEL = "總計"              # grand-total row of region files
HEADER_ROW, FIRST_ROW = 1, 2


def scan_reports(cells: DataFrame) -> DataFrame:
    """One row per file: year and subject from its name, sheet and cell counts.

    ``year`` is the leading number of the name as written (ROC for most
    reports, Gregorian for childcare); ``subject`` drops that number, a
    following ``年`` and the extension.
    """
    subject = F.regexp_replace(F.regexp_replace("file", r"^\d+年?", ""), r"\.[^.]*$", "")
    return (cells.groupBy("file")
            .agg(F.countDistinct("sheet_idx").cast("int").alias("sheets"),
                 F.count(F.lit(1)).alias("cells"))
            .select("file", roc_year_of("file").alias("year"), subject.alias("subject"),
                    "sheets", "cells"))


def pick_files(cells: DataFrame, name_pattern: str) -> DataFrame:
    """Cells of files whose name matches ``name_pattern``, with the file's year."""
    return (cells.filter(F.col("file").rlike(name_pattern))
            .withColumn("year", roc_year_of("file")))


def region_file_names(cells: DataFrame, exclude: tuple[str, ...] = ("fertility_rates.xlsx",)) -> DataFrame:
    """Files whose row-1 column-0 header marks a region table."""
    return (cells.filter((F.col("row") == HEADER_ROW) & (F.col("col") == 0)
                         & strip_whitespace("value").isin(*REGION_HEADERS)
                         & ~F.col("file").isin(*exclude))
            .select("file").distinct())


def region_labels(cells: DataFrame) -> DataFrame:
    """Column-0 labels of body rows with a flag for the note row."""
    return (cells.filter((F.col("row") >= FIRST_ROW) & (F.col("col") == 0))
            .select("file", "sheet_idx", "row", F.col("value").alias("label"))
            .withColumn("is_note", strip_whitespace("label").startswith(NOTE_PREFIX)))


def region_table(cells: DataFrame, headers: Mapping[str, str],
                 keep_total: bool = True) -> DataFrame:
    """Pivot a region file into ``(file, row, label, <columns>)`` text values.

    ``headers`` maps a header text (whitespace ignored) to its output column;
    headers not listed are ignored, and a missing cell gives null. The note
    row is dropped, and the total row too unless ``keep_total``.
    """
    names = list(headers.values())
    pairs = []
    for text, name in headers.items():
        pairs += [F.lit(text), F.lit(name)]
    header_cells = (cells.filter((F.col("row") == HEADER_ROW) & (F.col("col") > 0))
                    .select("file", "sheet_idx", "col",
                            F.try_element_at(F.create_map(*pairs), strip_whitespace("value")).alias("name"))
                    .filter(F.col("name").isNotNull()))
    labels = region_labels(cells).filter(~F.col("is_note"))
    if not keep_total:
        labels = labels.filter(strip_whitespace("label") != TOTAL_LABEL)
    values = (cells.filter((F.col("row") >= FIRST_ROW) & (F.col("col") > 0))
              .join(header_cells, ["file", "sheet_idx", "col"])
              .select("file", "sheet_idx", "row", "name", "value"))
    return (labels.join(values, ["file", "sheet_idx", "row"], "left")
            .groupBy("file", "sheet_idx", "row", "label")
            .pivot("name", names).agg(F.first("value")))


def indicator_table(cells: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Pivot an indicator file (regions across) into ``(file, col, region, <columns>)``.

    One row per region column of row 1; ``labels`` maps an indicator label in
    column 0 (whitespace ignored) to its output column.
    """
    names = list(labels.values())
    pairs = []
    for text, name in labels.items():
        pairs += [F.lit(text), F.lit(name)]
    regions = (cells.filter((F.col("row") == HEADER_ROW) & (F.col("col") > 0))
               .select("file", "sheet_idx", "col", F.col("value").alias("region")))
    row_names = (cells.filter((F.col("row") >= FIRST_ROW) & (F.col("col") == 0))
                 .select("file", "sheet_idx", "row",
                         F.try_element_at(F.create_map(*pairs), strip_whitespace("value")).alias("name"))
                 .filter(F.col("name").isNotNull()))
    values = (cells.filter((F.col("row") >= FIRST_ROW) & (F.col("col") > 0))
              .join(row_names, ["file", "sheet_idx", "row"])
              .select("file", "sheet_idx", "col", "name", "value"))
    return (regions.join(values, ["file", "sheet_idx", "col"], "left")
            .groupBy("file", "sheet_idx", "col", "region")
            .pivot("name", names).agg(F.first("value")))


def region_row_counts(cells: DataFrame) -> DataFrame:
    """Per file: region rows between the header and the note row, and the layout facts.

    Returns ``file, region_rows, first_label, last_label, has_note``. A row
    counts when any of its cells is present; missing cells are not rows.
    """
    labels = region_labels(cells)
    note = labels.filter("is_note").groupBy("file").agg(F.min("row").alias("note_row"))
    body_rows = (cells.filter(F.col("row") >= FIRST_ROW).select("file", "row").distinct()
                 .join(note, "file", "left")
                 .filter(F.col("note_row").isNull() | (F.col("row") < F.col("note_row")))
                 .groupBy("file").agg(F.count(F.lit(1)).alias("region_rows")))
    last_row = cells.groupBy("file").agg(F.max("row").alias("last_row"))
    first = (labels.filter(F.col("row") == FIRST_ROW)
             .select("file", strip_whitespace("label").alias("first_label")))
    last = (labels.join(last_row, "file").filter(F.col("row") == F.col("last_row"))
            .select("file", F.col("label").alias("last_label")))
    files = cells.select("file").distinct()
    return (files.join(body_rows, "file", "left").join(first, "file", "left")
            .join(last, "file", "left").join(last_row, "file", "left")
            .join(note, "file", "left")
            .select("file", F.coalesce("region_rows", F.lit(0)).alias("region_rows"),
                    "first_label", "last_label", "last_row", "note_row"))


def validate_region_reports(cells: DataFrame, expected_rows: int = 23) -> DataFrame:
    """Every layout violation of every region file: ``(file, rule, detail)``.

    Rules: ``row_count`` (exactly ``expected_rows`` region rows before the
    note row), ``first_label`` (the first body row is the total) and
    ``last_row`` (the file ends with the note row). All violations are listed
    rather than stopping at the first.
    """
    facts = region_row_counts(cells.join(region_file_names(cells), "file", "left_semi"))
    checks = [
        ("row_count", F.col("region_rows") != expected_rows,
         F.format_string(f"expected {expected_rows} region rows, found %d", "region_rows")),
        ("first_label", F.coalesce(F.col("first_label") != TOTAL_LABEL, F.lit(True)),
         F.concat(F.lit(f"row {FIRST_ROW} label is "), F.coalesce(F.col("first_label"), F.lit("missing")))),
        ("last_row", ~F.coalesce(strip_whitespace("last_label").startswith(NOTE_PREFIX), F.lit(False)),
         F.concat(F.lit("last row "), F.col("last_row").cast("string"), F.lit(" is not the note row"))),
    ]
    found = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.alias("detail")))
                      for rule, cond, detail in checks])
    return (facts.select("file", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("v"))
            .select("file", "v.rule", "v.detail"))


def valid_region_files(cells: DataFrame, expected_rows: int = 23) -> DataFrame:
    """Files whose region row count (rows before the note row) is exactly ``expected_rows``."""
    note = (region_labels(cells).filter("is_note").groupBy("file")
            .agg(F.min("row").alias("note_row")))
    return (cells.filter(F.col("row") >= FIRST_ROW).select("file", "row").distinct()
            .join(note, "file", "left")
            .filter(F.col("note_row").isNull() | (F.col("row") < F.col("note_row")))
            .groupBy("file").agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") == expected_rows).select("file"))


def period_positions(periods: DataFrame, order: list[str]) -> DataFrame:
    """Number the distinct periods in order. The table holds one row per
    observed period (a few hundred at most), so a global window is cheap."""
    return periods.distinct().withColumn("_pos", F.row_number().over(Window.orderBy(*order)))

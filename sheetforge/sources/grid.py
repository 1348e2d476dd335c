"""Decoded workbook grids: one row per sheet row, cells by position.

A grid row is ``file_id, sheet_idx, sheet, row_idx, cells, error``. Empty
sheets carry one marker row with null ``row_idx``; unreadable files carry one
marker row with an ``error`` and null sheet fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.functions.text import clean_cell
from sheetforge.operators.joins import sized_broadcast
from sheetforge.sources.deliveries import files_of_kind

GRID_KEY = ["file_id", "sheet_idx", "row_idx"]
GRID_COLUMNS = ["file_id", "sheet_idx", "sheet", "row_idx", "cells", "error"]


def workbook_grid(deliveries: DataFrame, sheet_rows: DataFrame, kind: str, sheets=None) -> DataFrame:
    """Grid rows of the workbooks of one delivery kind, copies removed.

    ``sheets`` optionally keeps only sheets with these exact names; the name
    test runs on a pruned scan and keeps whole sheets, including rows whose
    name cell is missing. Rows are never repeated in the
    input, so none are compared or moved here.
    """
    files = files_of_kind(deliveries, kind).select("file_id")
    g = sheet_rows.join(files, "file_id", "left_semi")
    if sheets is not None:
        named = (
            sheet_rows.filter(F.col("sheet").isin(list(sheets)))
            .join(files, "file_id", "left_semi")
            .select("file_id", "sheet_idx")
            .distinct()
        )
        g = g.join(sized_broadcast(named), ["file_id", "sheet_idx"], "left_semi")
    return g.select(*GRID_COLUMNS)


def cleaned_cells(cells):
    """Cells trimmed, blanks as null."""
    return F.transform(cells, lambda c: clean_cell(c))


def sheet_profile(grid: DataFrame, probe_rows: int) -> DataFrame:
    """One row per ``(file_id, sheet_idx)`` of a grid, marker rows included.

    Holds the sheet name (its first non-null spelling), the number of rows with
    a position, the widest row, whether a marker row carries an error, and the
    first ``probe_rows`` rows as ``(row_idx, cells)`` structs for layout
    detection. That array is bounded by ``probe_rows``, however long the sheet.

    Rows are counted first per sheet, spelling and probed row: a task keeps only
    numbers for these and never sorts or moves the rows below the probed ones.
    """
    head = F.when(F.col("row_idx") < probe_rows, F.struct("row_idx", "cells"))
    counted = grid.groupBy("file_id", "sheet_idx", "sheet", head.alias("head")).agg(
        F.count("row_idx").alias("rows"),
        F.max(F.when(F.col("row_idx").isNotNull(), F.size("cells"))).alias("width"),
        F.max(F.col("error").isNotNull()).alias("has_error"),
    )
    return counted.groupBy("file_id", "sheet_idx").agg(
        F.min("sheet").alias("sheet"),
        F.sum("rows").alias("rows"),
        F.max("width").alias("width"),
        F.max("has_error").alias("has_error"),
        F.array_sort(F.collect_set("head")).alias("head"),
    )


def table_scan(sheet_rows: DataFrame, header_row: int = 0) -> DataFrame:
    """Any sheet read as a named table: one row per cell below the header.

    Returns ``file_id, sheet_idx, sheet, row_idx, position, column, value`` in
    long form, so sheets with different headers share one plan; ``column`` is
    the trimmed header text of the cell's position (``col_<n>`` when blank).
    """
    g = sheet_rows.filter(F.col("row_idx").isNotNull()).select(*GRID_COLUMNS)
    headers = g.filter(F.col("row_idx") == header_row).select(
        "file_id", "sheet_idx", cleaned_cells(F.col("cells")).alias("_hdr")
    )
    body = g.filter(F.col("row_idx") > header_row).join(headers, ["file_id", "sheet_idx"])
    long = body.select(
        "file_id",
        "sheet_idx",
        "sheet",
        "row_idx",
        F.posexplode(cleaned_cells(F.col("cells"))).alias("position", "value"),
        "_hdr",
    )
    name = F.coalesce(
        F.get(F.col("_hdr"), F.col("position")),
        F.concat(F.lit("col_"), F.col("position").cast("string")),
    )
    return long.select(
        "file_id",
        "sheet_idx",
        "sheet",
        "row_idx",
        F.col("position").cast("int").alias("position"),
        name.alias("column"),
        "value",
    )

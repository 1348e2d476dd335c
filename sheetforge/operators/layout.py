"""Sheet layouts: header rows, combined headers, rule blocks, and the unpivot.

Layouts differ from sheet to sheet, so they are kept as data — one row per
sheet with its header row, headers and blocks — and joined to the grid on
``(file_id, sheet_idx)``. The plan does not grow with the number of sheets,
and the layout table holds one small row per sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.functions.text import any_filled, clean_cell
from sheetforge.operators.joins import sized_broadcast
from sheetforge.sources.grid import cleaned_cells, sheet_profile


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring."""
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return F.coalesce(cond, F.lit(False))


def _row_cells(head: Column, idx: Column) -> Column:
    return F.try_element_at(F.filter(head, lambda r: r["row_idx"] == idx), F.lit(1))["cells"]


def header_layout(
    grid: DataFrame,
    keywords: Sequence[str],
    default_row: int,
    probe_rows: int = P.HEADER_PROBE_ROWS,
) -> DataFrame:
    """Per sheet: ``header_idx`` (first probed row containing a keyword, else
    ``default_row``), ``found``, the cleaned header and title-row cells, and the
    sheet's name, row count, width and error flag. ``header_raw`` keeps the
    header cells as delivered."""
    prof = sheet_profile(grid, probe_rows)
    hits = F.filter(
        F.col("head"),
        lambda r: contains_any(F.lower(F.array_join(r["cells"], " ")), keywords),
    )
    first_hit = F.try_element_at(hits, F.lit(1))["row_idx"]
    prof = prof.withColumn("found", first_hit.isNotNull())
    prof = prof.withColumn("header_idx", F.coalesce(first_hit, F.lit(default_row)).cast("long"))
    prof = prof.withColumn("header_raw", _row_cells(F.col("head"), F.col("header_idx")))
    prof = prof.withColumn("header_cells", cleaned_cells(F.col("header_raw")))
    prof = prof.withColumn("top_cells", cleaned_cells(_row_cells(F.col("head"), F.col("header_idx") - 1)))
    return prof.drop("head")


def combined_headers(header_cells: Column, top_cells: Column) -> Column:
    """``'top | bottom'`` per position, or ``bottom`` when the title cell is blank.

    ``zip_with`` evaluates each row array once, however many positions it has.
    """
    bottom = F.coalesce(header_cells, F.array().cast("array<string>"))
    top = F.coalesce(top_cells, F.array().cast("array<string>"))

    def one(b, t):
        b = F.coalesce(b, F.lit(""))
        return F.when(t.isNotNull(), F.concat(t, F.lit(" | "), b)).otherwise(b)

    return F.zip_with(bottom, top, one)


def rule_id(lead: Column, block: Column) -> Column:
    """Rule id of a block from the part of its lead header before the bar.

    First whole word of 1-4 letters then 1-3 digits; else the last token that
    has a digit; else ``Inv`` and the block number on two digits.
    """
    before = F.trim(F.substring_index(F.coalesce(lead, F.lit("")), "|", 1))
    word = F.nullif(F.regexp_extract(before, P.RULE_ID_PATTERN, 0), F.lit(""))
    tokens = F.filter(F.split(before, r"(?U)[\s\-_/.]+"), lambda t: t.rlike("[0-9]"))
    last_digit_token = F.try_element_at(tokens, F.lit(-1))
    return F.coalesce(word, last_digit_token, F.format_string("Inv%02d", block))


def block_domain(lead: Column) -> Column:
    """Text after the first bar of the lead header, or the whole header; null if blank."""
    after = F.when(lead.contains("|"), F.regexp_extract(lead, r"(?s)^[^|]*\|(.*)$", 1)).otherwise(lead)
    return clean_cell(after)


def rule_blocks(
    layout: DataFrame,
    first_column: int = P.STATION_COLUMNS,
    size: int = P.BLOCK_SIZE,
    stop_words: Sequence[str] = P.BLOCK_STOP_WORDS,
) -> DataFrame:
    """One row per rule block of each sheet of ``layout``.

    Headers are combined with the title row, and columns are cut from the
    first position at or after ``first_column`` whose lower-cased header holds
    a stop word. The rest, from ``first_column`` on, form blocks of ``size``
    columns; the last may be short. Each block row carries its number, start,
    width, rule id, domain and ``header_ok`` (no regional mark in the lead
    header and an id that does not start with a digit), plus the sheet's
    ``header_idx`` and ``country_code``.
    """
    lay = layout.withColumn("headers", combined_headers(F.col("header_cells"), F.col("top_cells")))
    stops = F.transform(
        F.col("headers"), lambda h, i: (i >= first_column) & contains_any(F.lower(h), stop_words)
    )
    lay = lay.withColumn("_cut", F.array_position(stops, True))
    lay = lay.withColumn(
        "ncols", F.when(F.col("_cut") > 0, F.col("_cut") - 1).otherwise(F.size("headers")).cast("int")
    )
    nblocks = F.when(
        F.col("ncols") > first_column, F.ceil((F.col("ncols") - first_column) / F.lit(size))
    ).otherwise(0).cast("int")
    seq = F.when(nblocks > 0, F.sequence(F.lit(1), nblocks)).otherwise(F.array().cast("array<int>"))
    blocks = lay.select(
        "file_id", "sheet_idx", "header_idx", "country_code", "ncols", "headers", F.explode(seq).alias("block")
    )
    blocks = blocks.withColumn("start", (F.lit(first_column) + (F.col("block") - 1) * size).cast("int"))
    blocks = blocks.withColumn("_lead", F.get(F.col("headers"), F.col("start")))
    blocks = blocks.withColumn("invariant", rule_id(F.col("_lead"), F.col("block")))
    return blocks.select(
        "file_id",
        "sheet_idx",
        "header_idx",
        "country_code",
        "block",
        "start",
        F.least(F.lit(size), F.col("ncols") - F.col("start")).cast("int").alias("width"),
        "invariant",
        block_domain(F.col("_lead")).alias("domain"),
        (
            ~F.coalesce(F.lower(F.col("_lead")).contains(P.REGIONAL_BLOCK_MARK), F.lit(False))
            & ~F.col("invariant").rlike("^[0-9]")
        ).alias("header_ok"),
    )


def data_rows(grid: DataFrame, layout: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Grid rows below each sheet's header, joined to ``cols`` of the per-sheet layout.

    Cells stay raw; callers clean only the cells they read, so no row array is
    cleaned twice. The layout, one short row per sheet, goes to the rows after a
    size check, so the rows themselves are not shuffled.
    """
    lay = sized_broadcast(layout.select("file_id", "sheet_idx", "header_idx", *cols))
    rows = grid.filter(F.col("row_idx").isNotNull()).join(lay, ["file_id", "sheet_idx"])
    return rows.filter(F.col("row_idx") > F.col("header_idx"))


def cell_at(pos) -> Column:
    """Cleaned cell at a 0-based position of the raw ``cells`` array (null when absent)."""
    return clean_cell(F.get(F.col("cells"), pos))


def _block_array(blocks: DataFrame, *fields: str) -> DataFrame:
    """One row per sheet with its blocks as one short array (a sheet has at most a few dozen)."""
    return blocks.groupBy("file_id", "sheet_idx", "header_idx", "country_code").agg(
        F.array_sort(F.collect_list(F.struct("block", "start", "width", *fields))).alias("_blocks")
    )


def filled_blocks(grid: DataFrame, blocks: DataFrame) -> DataFrame:
    """``file_id, sheet_idx, block`` of blocks with a value on some row with a cost center.

    Each data row yields the numbers of its filled blocks, and the distinct that
    follows leaves at most one row per block and partition before the shuffle.
    """
    rows = data_rows(grid, _block_array(blocks), ["_blocks"]).filter(cell_at(0).isNotNull())

    def has(b):
        return any_filled(F.slice("cells", b["start"] + 1, b["width"]))

    filled = F.transform(F.filter("_blocks", has), lambda b: b["block"])
    return rows.select("file_id", "sheet_idx", F.explode(filled).alias("block")).distinct()


def kept_blocks(blocks: DataFrame, grid: DataFrame) -> DataFrame:
    """Block rows with ``kept``: header rules hold and the block has a value somewhere."""
    filled = filled_blocks(grid, blocks).withColumn("_filled", F.lit(True))
    out = blocks.join(filled, ["file_id", "sheet_idx", "block"], "left")
    return out.withColumn("kept", F.col("header_ok") & F.coalesce("_filled", F.lit(False))).drop(
        "_filled", "header_ok"
    )


def unpivot_kept(grid: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per data row with a cost center and kept block.

    Yields country, cost center, block number, rule id, domain (if ``kept`` has
    it) and the block's three cells (status, year text, cost text), cleaned.
    """
    names = [c for c in ("invariant", "domain") if c in kept.columns]
    rows = data_rows(grid, _block_array(kept, *names), ["country_code", "_blocks"])
    rows = rows.withColumn("cost_center", cell_at(0)).filter(F.col("cost_center").isNotNull())

    def block(b):
        cell = lambda i: F.when(b["width"] > i, F.get(F.col("cells"), b["start"] + i))
        return F.struct(
            b["block"].alias("block"), *[b[c].alias(c) for c in names],
            cell(0).alias("status"), cell(1).alias("year_text"), cell(2).alias("cost_text"),
        )

    # Only the cells of a block are repeated, not the whole row.
    out = rows.select(
        "file_id", "sheet_idx", "row_idx", "country_code", "cost_center", F.inline(F.transform("_blocks", block))
    )
    return out.withColumns({c: clean_cell(F.col(c)) for c in ("status", "year_text", "cost_text")})

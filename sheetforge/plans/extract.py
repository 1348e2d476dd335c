"""Extraction of stage tables from decoded workbooks.

Invariants workbooks give the station register, the long compliance (study)
table and the country dimension; extraction workbooks give the master station
list, the scored questionnaire and inspection counts. Each function takes
DataFrames and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.functions.dates import name_date_separated
from sheetforge.functions.scores import decimal_amount, is_no, is_yes, score_status, whole_number
from sheetforge.functions.text import any_filled, clean_cell, sanitize_name, snake_key, unicode_trim
from sheetforge.operators.layout import (
    cell_at,
    data_rows,
    header_layout,
    kept_blocks,
    rule_blocks,
    unpivot_kept,
)
from sheetforge.operators.joins import sized_broadcast
from sheetforge.operators.lookups import alias_contained, country_spellings, folded_aliases, resolve_country
from sheetforge.session import materialize
from sheetforge.sources.deliveries import EXTRACTION, INVARIANTS, files_of_kind
from sheetforge.sources.grid import cleaned_cells, workbook_grid


class Lookups:
    """The fixed country tables, reduced once to one code per folded spelling.

    Both lookups are size-checked once here and then broadcast wherever they
    are joined.
    """

    def __init__(self, country_names: DataFrame, country_aliases: DataFrame):
        self.country_names = country_names
        self.country_aliases = country_aliases
        self.spellings = sized_broadcast(country_spellings(country_names, country_aliases))
        self.aliases = sized_broadcast(folded_aliases(country_aliases))


# ---------------------------------------------------------------- invariants


def invariants_layout(
    deliveries: DataFrame,
    sheet_rows: DataFrame,
    lookups: Lookups,
    keywords: Sequence[str] = P.STATION_HEADER_KEYWORDS,
    default_row: int = P.STATION_HEADER_DEFAULT,
) -> tuple[DataFrame, DataFrame]:
    """(grid, layout) of invariants workbooks; layout carries each sheet's country code.

    The layout, one row per sheet, is computed once for its several uses.
    """
    raw = workbook_grid(deliveries, sheet_rows, INVARIANTS)
    grid = raw.drop("sheet", "error")
    layout = header_layout(raw, keywords, default_row)
    return grid, materialize(resolve_country(layout, "sheet", lookups.spellings))


def country_sheets(layout: DataFrame) -> DataFrame:
    """Sheets that have rows, are readable and resolve to a country."""
    return layout.filter(
        F.col("sheet_idx").isNotNull()
        & F.col("country_code").isNotNull()
        & (F.col("rows") > 0)
        & ~F.col("has_error")
    )


def require_country_sheets(deliveries: DataFrame, sheet_rows: DataFrame, lookups: Lookups, with_rows: bool = True) -> None:
    """Raise an error if no invariants sheet names a country, so that no run replaces a table by an empty one.

    With ``with_rows`` the sheet must also have rows. Stops at the first sheet found.
    """
    s = sheet_rows.filter(F.col("row_idx").isNotNull() & F.col("error").isNull()) if with_rows else sheet_rows
    s = s.join(files_of_kind(deliveries, INVARIANTS).select("file_id"), "file_id", "left_semi").select("sheet")
    if resolve_country(s, "sheet", lookups.spellings).filter(F.col("country_code").isNotNull()).isEmpty():
        raise ValueError("no sheet of the invariants workbooks can be used: none names a country" + (" and has rows" if with_rows else ""))


def extract_stations(
    deliveries: DataFrame,
    sheet_rows: DataFrame,
    lookups: Lookups,
    exclude_patterns: Sequence[str] = (),
) -> DataFrame:
    """Station register: every row below the header of every country sheet.

    The first five cells are the station attributes by position, trimmed with
    blanks as null; rows with all five null are skipped. Sheets whose name
    matches one of ``exclude_patterns`` (regular expressions, case ignored)
    are left out before anything else.
    """
    grid, layout = invariants_layout(deliveries, sheet_rows, lookups)
    sheets = country_sheets(layout)
    for pattern in exclude_patterns:
        sheets = sheets.filter(~F.coalesce(F.col("sheet").rlike(f"(?i){pattern}"), F.lit(False)))
    rows = data_rows(grid, sheets, ["sheet", "country_code"])
    # Blank rows go before their cells are cleaned: a filter on the cleaned ones would clean them twice.
    rows = rows.filter(any_filled(F.slice("cells", 1, len(P.STATION_FIELDS))))
    five = [cell_at(i).alias(name) for i, name in enumerate(P.STATION_FIELDS)]
    return rows.select("file_id", "sheet_idx", "row_idx", "sheet", *five, "country_code")


def extract_countries(deliveries: DataFrame, sheet_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Each distinct sheet name of the invariants workbooks that resolves to a country."""
    files = files_of_kind(deliveries, INVARIANTS).select("file_id")
    names = (
        sheet_rows.filter(F.col("sheet").isNotNull())
        .join(files, "file_id", "left_semi")
        .select(F.col("sheet").alias("country"))
        .distinct()
    )
    resolved = resolve_country(names, "country", lookups.spellings)
    return resolved.filter(F.col("country_code").isNotNull()).select("country", "country_code")


def header_rows(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Detected header row of every non-empty invariants sheet (station preset)."""
    raw = workbook_grid(deliveries, sheet_rows, INVARIANTS)
    layout = header_layout(raw, P.STATION_HEADER_KEYWORDS, P.STATION_HEADER_DEFAULT)
    return layout.filter(F.col("sheet_idx").isNotNull() & (F.col("rows") > 0)).select(
        "file_id", "sheet_idx", "header_idx", "found"
    )


def sheet_report(deliveries: DataFrame, sheet_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Status of every invariants sheet: used, not_country, empty or unreadable."""
    _, layout = invariants_layout(deliveries, sheet_rows, lookups)
    bad_files = layout.filter("has_error").select("file_id").distinct().withColumn("_bad", F.lit(True))
    lay = layout.join(bad_files, "file_id", "left")
    status = (
        F.when(F.col("_bad").isNotNull(), F.lit("unreadable"))
        .when(F.col("rows") == 0, F.lit("empty"))
        .when(F.col("country_code").isNull(), F.lit("not_country"))
        .otherwise(F.lit("used"))
    )
    return lay.select(
        "file_id",
        "sheet_idx",
        "sheet",
        status.alias("status"),
        F.col("rows").cast("long").alias("rows"),
        F.col("width").cast("int").alias("width"),
    )


class Study:
    """The long compliance table of invariants workbooks and its block layout."""

    def __init__(self, deliveries: DataFrame, sheet_rows: DataFrame, lookups: Lookups):
        grid, layout = invariants_layout(
            deliveries, sheet_rows, lookups, P.STUDY_HEADER_KEYWORDS, P.STUDY_HEADER_DEFAULT
        )
        self.grid = grid
        self.blocks = materialize(kept_blocks(materialize(rule_blocks(country_sheets(layout))), grid))

    def of_files(self, files: DataFrame) -> Study:
        """The study of some workbooks only; the others' rows are never unpivoted."""
        part = copy(self)
        part.blocks = self.blocks.join(files.select("file_id"), "file_id", "left_semi")
        return part

    def long(self) -> DataFrame:
        """One row per station row with a cost center and kept block, with all block cells."""
        return unpivot_kept(self.grid, self.blocks.filter("kept"))

    def study(self) -> DataFrame:
        return unpivot_kept(self.grid, self.blocks.filter("kept").drop("domain")).select(
            "file_id", "sheet_idx", "row_idx", "block", "country_code", "cost_center", "invariant", "status"
        )

    def sheet_blocks(self) -> DataFrame:
        return self.blocks.select(
            "file_id", "sheet_idx", "block", "invariant", "domain", "start", "width", "kept"
        )

    def unpivot(self) -> DataFrame:
        return self.long().select(
            "file_id",
            "sheet_idx",
            "row_idx",
            "block",
            "domain",
            "year_text",
            "cost_text",
            whole_number(F.col("year_text")).alias("year"),
            decimal_amount(F.col("cost_text")).alias("cost"),
        )

    def scored(self) -> DataFrame:
        """Study rows with their numeric score."""
        return self.study().withColumn("score", score_status(F.col("status")))


# ---------------------------------------------------------------- extraction


def extraction_layout(deliveries: DataFrame, sheet_rows: DataFrame, sheets: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(grid, layout) of the named sheets of extraction workbooks (extraction preset)."""
    raw = workbook_grid(deliveries, sheet_rows, EXTRACTION, sheets=sheets)
    layout = header_layout(raw, P.EXTRACTION_HEADER_KEYWORDS, P.EXTRACTION_HEADER_DEFAULT)
    return raw.drop("error"), materialize(layout.filter(F.col("rows") > 0))


def _match_key(c: Column) -> Column:
    return F.lower(unicode_trim(c))


def _first_position(headers: Column, names: Sequence[str]) -> Column:
    """0-based position of the first header (in column order) equal to one of ``names``."""
    flags = F.transform(headers, lambda h: F.coalesce(_match_key(h).isin(*names), F.lit(False)))
    p = F.array_position(flags, True)
    return F.when(p > 0, p - 1)


def _cell(pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.get(F.col("cells"), pos.cast("int")))


def _batch_dates(deliveries: DataFrame) -> DataFrame:
    d = files_of_kind(deliveries, EXTRACTION)
    return d.select(
        "file_id",
        F.coalesce(name_date_separated(F.col("file_name")), F.to_date("modified_at")).alias("batch_date"),
    )


def extract_master(deliveries: DataFrame, sheet_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Master station list from the 'HSE Invariants' sheet of every extraction workbook."""
    grid, layout = extraction_layout(deliveries, sheet_rows, [P.MASTER_SHEET])
    fields = {}
    for alias, field in P.MASTER_COLUMN_ALIASES.items():
        fields.setdefault(field, []).append(alias)
    for field, names in fields.items():
        layout = layout.withColumn(f"_p_{field}", _first_position(F.col("header_cells"), names))
    cols = [f"_p_{f}" for f in fields]
    rows = data_rows(grid.drop("sheet"), layout, cols)
    out = rows.select(
        "file_id",
        "row_idx",
        *[clean_cell(_cell(F.col(f"_p_{f}"))).alias(f) for f in ("affiliate", "station_code", "station_name", "management_method")],
    )
    out = alias_contained(out, "affiliate", lookups.aliases)
    out = out.join(_batch_dates(deliveries), "file_id")
    return out.select(
        "file_id", "row_idx", "batch_date", "affiliate", "station_code", "station_name", "management_method", "country_code"
    )


def _question_key(c: Column) -> Column:
    return F.regexp_replace(_match_key(c), r"([a-z])[. _]+([0-9])", "$1$2")


def extract_answers(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Scored questionnaire rows of the 'Questions' sheets (header in row 0).

    A non-blank D.02 answer decides: yes scores 0, no scores 100, anything
    else drops the row. Otherwise EP11 decides: yes 100, no 0, else dropped.
    Rows without a station code are dropped; repeated codes stay.
    """
    raw = workbook_grid(deliveries, sheet_rows, EXTRACTION, sheets=[P.QUESTIONS_SHEET])
    hdr = raw.filter(F.col("row_idx") == 0).select(
        "file_id", "sheet_idx", cleaned_cells(F.col("cells")).alias("h")
    )
    code_pos = F.lit(None).cast("int")
    for name in reversed(P.ANSWER_CODE_HEADERS):
        p = _first_position(F.col("h"), [name])
        code_pos = F.when(p.isNotNull(), p).otherwise(code_pos)

    def qpos(qid):
        p = F.array_position(F.transform(F.col("h"), lambda x: F.coalesce(_question_key(x) == qid, F.lit(False))), True)
        return F.when(p > 0, p - 1)

    hdr = hdr.select(
        "file_id",
        "sheet_idx",
        code_pos.alias("_pc"),
        qpos(P.D02_QUESTION).alias("_pd"),
        qpos(P.EP11_QUESTION).alias("_pe"),
    ).filter(F.col("_pc").isNotNull())
    body = raw.filter(F.col("row_idx") > 0).drop("sheet", "error").join(hdr, ["file_id", "sheet_idx"])
    body = body.select(
        "file_id",
        "row_idx",
        clean_cell(_cell(F.col("_pc"))).alias("_code"),
        clean_cell(_cell(F.col("_pd"))).alias("_d02"),
        clean_cell(_cell(F.col("_pe"))).alias("_ep11"),
    )
    code, d02, ep11 = F.col("_code"), F.col("_d02"), F.col("_ep11")
    scored = body.select(
        "file_id",
        "row_idx",
        code.alias("station_code"),
        F.when(d02.isNotNull(), F.when(is_yes(d02), 0).when(is_no(d02), 100))
        .otherwise(F.when(is_yes(ep11), 100).when(is_no(ep11), 0))
        .cast("int")
        .alias("status"),
        F.when(d02.isNotNull(), F.when(is_yes(d02), 0).when(is_no(d02), 1)).cast("int").alias("d_02"),
        F.when(d02.isNull(), F.when(is_yes(ep11), 100).when(is_no(ep11), 0)).cast("int").alias("ep11"),
    )
    return scored.filter(F.col("station_code").isNotNull() & F.col("status").isNotNull())


def extract_inspections(deliveries: DataFrame, sheet_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Inspection counts per affiliate and sub-zone of every 'Inspections' sheet."""
    grid, layout = extraction_layout(deliveries, sheet_rows, [P.INSPECTIONS_SHEET])

    def pos(name):
        flags = F.transform(F.col("header_cells"), lambda h: F.coalesce(snake_key(h) == name, F.lit(False)))
        p = F.array_position(flags, True)
        return F.when(p > 0, p - 1)

    layout = layout.select(
        "file_id", "sheet_idx", "header_idx",
        pos("affiliate").alias("_pa"), pos("sub_zone").alias("_ps"), pos("inspection_count").alias("_pn"),
    )
    rows = data_rows(grid.drop("sheet"), layout, ["_pa", "_ps", "_pn"])
    count = clean_cell(_cell(F.col("_pn"))).try_cast("double")
    out = rows.select(
        "file_id",
        "row_idx",
        clean_cell(_cell(F.col("_pa"))).alias("affiliate"),
        clean_cell(_cell(F.col("_ps"))).alias("sub_zone"),
        F.when(~F.isnan(count) & (count == F.floor(count)), count.cast("long")).alias("inspection_count"),
    )
    out = alias_contained(out, "affiliate", lookups.aliases)
    out = out.join(_batch_dates(deliveries), "file_id")
    return out.select(
        "file_id", "row_idx", "batch_date", "affiliate", "sub_zone", "inspection_count", "country_code"
    )


def extraction_stats(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows below the header and header width of each extraction sheet present."""
    grid, layout = extraction_layout(deliveries, sheet_rows, P.EXTRACTION_SHEETS)
    full = workbook_grid(deliveries, sheet_rows, EXTRACTION, sheets=P.EXTRACTION_SHEETS)
    all_sheets = header_layout(full, P.EXTRACTION_HEADER_KEYWORDS, P.EXTRACTION_HEADER_DEFAULT).filter(
        F.col("sheet_idx").isNotNull()
    )
    below = (
        data_rows(grid.drop("sheet"), layout, [])
        .groupBy("file_id", "sheet_idx")
        .agg(F.count("*").alias("_below"))
    )
    out = all_sheets.join(below, ["file_id", "sheet_idx"], "left")
    return out.select(
        "file_id",
        "sheet",
        F.coalesce("_below", F.lit(0)).cast("long").alias("rows"),
        F.size("header_cells").cast("int").alias("columns"),
    ).withColumn("columns", F.when(F.col("columns") >= 0, F.col("columns")))


def _unique_names(names: Column) -> Column:
    """Names made unique in position order: a repeat gets the next free ``_k``."""

    def step(seen, n):
        free = F.filter(
            F.sequence(F.lit(1), F.size(seen) + 1),
            lambda k: ~F.array_contains(seen, F.concat(n, F.lit("_"), k.cast("string"))),
        )
        chosen = F.when(
            F.array_contains(seen, n), F.concat(n, F.lit("_"), F.try_element_at(free, F.lit(1)).cast("string"))
        ).otherwise(n)
        return F.concat(seen, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def sanitize_headers(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Warehouse-safe, unique column names for the header row of each extraction sheet."""
    full = workbook_grid(deliveries, sheet_rows, EXTRACTION, sheets=P.EXTRACTION_SHEETS)
    layout = header_layout(full, P.EXTRACTION_HEADER_KEYWORDS, P.EXTRACTION_HEADER_DEFAULT).filter(
        F.col("sheet_idx").isNotNull() & F.col("header_cells").isNotNull()
    )
    names = F.transform(F.col("header_cells"), lambda h: sanitize_name(h))
    named = layout.select(
        "file_id", "sheet", "header_raw", _unique_names(names).alias("_names")
    )
    return named.select(
        "file_id",
        "sheet",
        F.posexplode(F.arrays_zip(F.col("header_raw").alias("raw"), F.col("_names").alias("name"))).alias(
            "position", "_z"
        ),
    ).select("file_id", "sheet", F.col("position").cast("int"), F.col("_z.raw").alias("raw"), F.col("_z.name").alias("name"))


def _contains_any_sql(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


# Equivalent DuckDB SQL for header_rows, over the tables as views under their
# names, built from the same keyword preset.
HEADER_ROWS_SQL = f"""
WITH f AS (SELECT file_id FROM deliveries WHERE lower(file_name) LIKE 'invariants%'),
r AS (
  SELECT DISTINCT s.file_id, s.sheet_idx, s.row_idx, s.cells
  FROM sheet_rows s JOIN f USING (file_id)
  WHERE s.row_idx IS NOT NULL AND s.sheet_idx IS NOT NULL
),
h AS (
  SELECT file_id, sheet_idx,
         min(CASE WHEN row_idx < {P.HEADER_PROBE_ROWS}
                   AND {_contains_any_sql("lower(array_to_string(cells, ' '))", P.STATION_HEADER_KEYWORDS)}
                  THEN row_idx END) AS hit
  FROM r GROUP BY file_id, sheet_idx
)
SELECT file_id, sheet_idx, coalesce(hit, {P.STATION_HEADER_DEFAULT}) AS header_idx, hit IS NOT NULL AS found
FROM h
"""


def _fold_country_sql(c: str) -> str:
    t = f"replace(replace(strip_accents(lower({c})), '’', ''''), '`', '''')"
    return f"trim(regexp_replace({t}, '[\\s\\-_.]+', ' ', 'g'))"


_SPELLINGS_CTE = f"""spell AS (
  SELECT folded, arg_min(code, (tier, priority, code)) AS code FROM (
    SELECT {_fold_country_sql('name')} AS folded, alpha_2 AS code, 0 AS tier, 0 AS priority FROM country_names
    UNION ALL SELECT {_fold_country_sql('official_name')}, alpha_2, 1, 0 FROM country_names
    UNION ALL SELECT {_fold_country_sql('common_name')}, alpha_2, 2, 0 FROM country_names
    UNION ALL SELECT {_fold_country_sql('alpha_2')}, alpha_2, 3, 0 FROM country_names
    UNION ALL SELECT {_fold_country_sql('alpha_3')}, alpha_2, 4, 0 FROM country_names
    UNION ALL SELECT {_fold_country_sql('alias')}, code, 5, priority FROM country_aliases
  ) WHERE folded IS NOT NULL AND folded <> ''
  GROUP BY folded
),
"""

# Equivalent DuckDB SQL for sheet_report: country spellings (names first, then
# aliases by priority), per-sheet sizes and the status of each sheet.
SHEET_REPORT_SQL = f"""
WITH f AS (SELECT file_id FROM deliveries WHERE lower(file_name) LIKE 'invariants%'),
g AS (SELECT DISTINCT s.* FROM sheet_rows s JOIN f USING (file_id)),
{_SPELLINGS_CTE}p AS (
  SELECT file_id, sheet_idx, min(sheet) AS sheet, count(row_idx) AS rows,
         max(CASE WHEN row_idx IS NOT NULL THEN len(cells) END) AS width,
         bool_or(error IS NOT NULL) AS has_error
  FROM g GROUP BY file_id, sheet_idx
),
bad AS (SELECT DISTINCT file_id FROM p WHERE has_error)
SELECT p.file_id, p.sheet_idx, p.sheet,
       CASE WHEN bad.file_id IS NOT NULL THEN 'unreadable'
            WHEN p.rows = 0 THEN 'empty'
            WHEN sp.code IS NULL THEN 'not_country'
            ELSE 'used' END AS status,
       p.rows, p.width
FROM p
LEFT JOIN bad USING (file_id)
LEFT JOIN spell sp ON sp.folded = {_fold_country_sql('p.sheet')}
"""

# Equivalent DuckDB SQL for extract_countries: raw sheet names of the
# invariants workbooks that resolve to a country.
EXTRACT_COUNTRIES_SQL = f"""
WITH f AS (SELECT file_id FROM deliveries WHERE lower(file_name) LIKE 'invariants%'),
n AS (SELECT DISTINCT s.sheet FROM sheet_rows s JOIN f USING (file_id) WHERE s.sheet IS NOT NULL),
{_SPELLINGS_CTE}
x AS (SELECT n.sheet AS country, sp.code AS country_code FROM n JOIN spell sp ON sp.folded = {_fold_country_sql('n.sheet')})
SELECT country, country_code FROM x
"""

"""Station history load: every stations_updated delivery applied in order.

The delivered station rows are keyed, cleaned and applied to the warehouse
history in one set-wise pass (see :mod:`sheetforge.operators.history`). The
load time of each file is its modification time, so the result does not
depend on when the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.functions.codes import station_key
from sheetforge.operators import history as H
from sheetforge.sources.deliveries import STATIONS, files_of_kind

UPDATE_KEY = ["file_id", "line"]
UPDATE_COLUMNS = ["file_id", "line", *P.HISTORY_ATTRIBUTES]


def station_files(deliveries: DataFrame) -> DataFrame:
    """``file_id, t``: stations_updated deliveries with their load time."""
    return files_of_kind(deliveries, STATIONS).select("file_id", F.col("modified_at").alias("t"))


def delivered_rows(deliveries: DataFrame, station_updates: DataFrame) -> DataFrame:
    """Station rows of stations deliveries, repeated copies of one line removed.

    Copies of a line are identical, so ``distinct`` (a hash aggregation)
    removes them.
    """
    rows = station_updates.select(*UPDATE_COLUMNS).distinct()
    return rows.join(station_files(deliveries), "file_id")


def station_batch(deliveries: DataFrame, station_updates: DataFrame) -> DataFrame:
    """Keyed batch rows (one per file and key, null keys dropped) with their load time ``t``."""
    rows = delivered_rows(deliveries, station_updates)
    keyed = H.keyed_batch(rows)
    return keyed.join(station_files(deliveries), "file_id")


def load_station_history(
    deliveries: DataFrame, station_updates: DataFrame, station_history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(final history, per-file inserted/closed counts) after every stations delivery."""
    return H.apply_deliveries(station_history, station_batch(deliveries, station_updates))


def load_compliance_history(study: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(type-2 history of each station's status per rule, per-file opened and closed counts).

    Every invariants workbook is applied at its modification time to an empty
    history. Of the rows of one station and rule in a workbook the first counts.
    """
    key = F.struct("country_code", "cost_center", "invariant").alias("_key")
    first = study.groupBy("file_id", key).agg(F.min_by("status", F.struct("sheet_idx", "row_idx", "block")).alias("status"))
    files = deliveries.select("file_id", F.col("modified_at").alias("t"))
    batch = first.join(files, "file_id").withColumn("line", F.lit(None).cast("long"))
    history, counts = H.apply_deliveries(H.init_history(batch, ["status"], key="_key"), batch, ["status"], key="_key")
    return history.select("_key.*", "status", "is_current", "start_date", "end_date"), counts


def load_stats(deliveries: DataFrame, station_updates: DataFrame, station_history: DataFrame) -> DataFrame:
    """Per stations delivery: rows read, dropped for a null key, repeated keys, versions opened and closed.

    One extra row with a null ``file_id`` holds the totals.
    """
    files = station_files(deliveries).select("file_id")
    rows = delivered_rows(deliveries, station_updates)
    valid = F.col("cost_center").isNotNull() & F.col("country_code").isNotNull()
    key = F.when(valid, station_key(F.col("country_code"), F.col("cost_center"), F.col("station_name")))
    read = rows.groupBy("file_id").agg(
        F.count("*").alias("read"),
        F.count_if(~valid).alias("dropped"),
        F.count(key).alias("_kept"),
        F.count_distinct(key).alias("_keys"),
    )
    _, counts = load_station_history(deliveries, station_updates, station_history)
    per_file = files.join(read, "file_id", "left").join(counts, "file_id", "left")
    per_file = per_file.select(
        "file_id",
        F.coalesce("read", F.lit(0)).cast("long").alias("read"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
        F.coalesce(F.col("_kept") - F.col("_keys"), F.lit(0)).cast("long").alias("duplicates"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
    )
    measures = ["read", "dropped", "duplicates", "inserted", "closed"]
    return per_file.rollup("file_id").agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def first_delivery_changes(deliveries: DataFrame, station_updates: DataFrame, station_history: DataFrame) -> DataFrame:
    """New, changed or unchanged label of each key of the earliest stations delivery."""
    first = files_of_kind(deliveries, STATIONS).groupBy().agg(
        F.min_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    )
    batch = station_batch(deliveries, station_updates).join(first, "file_id", "left_semi")
    return H.classify_changes(station_history, batch)


def current_stations(station_history: DataFrame) -> DataFrame:
    """Every open version, as stored."""
    return station_history.filter(F.col("is_current")).select(
        "id", "station_key", *P.HISTORY_ATTRIBUTES, "start_date"
    )


# Equivalent DuckDB SQL, over the tables as views under their names. The station key
# expression is shared by the three statements below.
_STATION_KEY_SQL = """coalesce(country_code, '') || '_' ||
  CASE WHEN length(coalesce(cost_center, '')) > 2
        AND lower(coalesce(cost_center, '')) <> lower(coalesce(country_code, ''))
       THEN cost_center ELSE coalesce(station_name, '') END"""

# Business key of every delivered station row; tests compare station_keys with it.
STATION_KEYS_SQL = f"""
SELECT DISTINCT file_id, line, {_STATION_KEY_SQL} AS station_key
FROM station_updates
"""

# Open versions of the warehouse history; tests compare current_stations with it.
CURRENT_STATIONS_SQL = """
SELECT id, station_key, country_code, cost_center, station_name, city, segmentation,
       management_method, start_date
FROM station_history
WHERE is_current
"""


def _canon_sql(c: str) -> str:
    return f"nfc_normalize(regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g'))"


# Changes of the first stations delivery against the current history;
# tests compare classify_changes with it.
CLASSIFY_CHANGES_SQL = f"""
WITH first_file AS (
  SELECT arg_min(file_id, (modified_at, file_id)) AS file_id
  FROM deliveries WHERE lower(file_name) LIKE 'stations%'
),
u AS (
  SELECT DISTINCT * FROM station_updates
  WHERE file_id = (SELECT file_id FROM first_file)
    AND cost_center IS NOT NULL AND country_code IS NOT NULL
),
k AS (SELECT *, {_STATION_KEY_SQL} AS station_key FROM u),
b AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY line) = 1),
c AS (
  SELECT * FROM station_history WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY start_date DESC, id DESC) = 1
),
j AS (
  SELECT b.station_key, b.line, c.station_key IS NOT NULL AS known,
         list_filter([
           {", ".join(f"CASE WHEN {_canon_sql('b.' + a)} <> {_canon_sql('c.' + a)} THEN '{a}' END" for a in P.HISTORY_ATTRIBUTES)}
         ], lambda x: x IS NOT NULL) AS diffs
  FROM b LEFT JOIN c ON b.station_key = c.station_key
)
SELECT station_key, line,
       CASE WHEN NOT known THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN known THEN diffs ELSE []::VARCHAR[] END AS diff_columns
FROM j
"""

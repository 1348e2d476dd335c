"""The delivery manifest: which file is what, when it was made, which is newest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetforge.functions.dates import name_date
from sheetforge.functions.text import snake_key
from sheetforge.operators.joins import sized_broadcast
from sheetforge.presets import LATE_DELIVERY_DAYS

INVARIANTS = "invariants"
EXTRACTION = "extraction"
STATIONS = "stations"


def delivery_kind(file_name: Column) -> Column:
    """``invariants``, ``extraction`` (``.xlsx`` only) or ``stations`` by name; else null."""
    n = F.lower(file_name)
    return (
        F.when(n.startswith("invariants"), F.lit(INVARIANTS))
        .when(n.startswith("extraction") & n.endswith(".xlsx"), F.lit(EXTRACTION))
        .when(n.startswith("stations"), F.lit(STATIONS))
    )


def files_of_kind(deliveries: DataFrame, kind: str) -> DataFrame:
    """Deliveries of one kind."""
    return deliveries.filter(delivery_kind(F.col("file_name")) == kind)


def file_dates(deliveries: DataFrame) -> DataFrame:
    """``file_id, name_date, batch_date``: the date in the name, else the modification date."""
    nd = name_date(F.col("file_name"))
    return deliveries.select(
        "file_id",
        nd.alias("name_date"),
        F.coalesce(nd, F.to_date("modified_at")).alias("batch_date"),
    )


def newest_per(df: DataFrame, group: list[str], ties_to_larger_id: bool = True) -> DataFrame:
    """Rows of ``df`` (``file_id``, ``modified_at``) that are newest per ``group``.

    Greatest ``modified_at`` wins; ties go to the larger (or smaller) file id.
    Written as ``max_by`` so partial aggregation reduces each partition before
    the shuffle, however many files one group holds.
    """
    fid = F.col("file_id") if ties_to_larger_id else -F.col("file_id")
    others = [c for c in df.columns if c not in group]
    best = df.groupBy(*group).agg(
        F.max_by(F.struct(*others), F.struct(F.col("modified_at"), fid)).alias("_best")
    )
    return best.select(*group, *[F.col(f"_best.{c}").alias(c) for c in others])


def latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Newest delivery of each kind: ``kind, file_id, file_name, modified_at``."""
    kinds = deliveries.select(
        delivery_kind(F.col("file_name")).alias("kind"), "file_id", "file_name", "modified_at"
    ).filter(F.col("kind").isNotNull())
    return newest_per(kinds, ["kind"])


def late_deliveries(deliveries: DataFrame, max_lag_days: int = LATE_DELIVERY_DAYS) -> DataFrame:
    """Deliveries dated in the name well before their arrival, and re-sent copies."""
    dated = deliveries.join(file_dates(deliveries), "file_id")
    lag = F.datediff(F.to_date("modified_at"), F.col("name_date"))
    resent = F.lower("file_name").startswith("copie de")
    return dated.select(
        "file_id", "file_name", "name_date", lag.alias("lag_days"), resent.alias("resent")
    ).filter((F.col("lag_days") > max_lag_days) | F.col("resent"))


def route_files(deliveries: DataFrame, routes: DataFrame) -> DataFrame:
    """Target table and business keys of each stage file, by longest name prefix.

    ``latest`` marks the newest file per target (ties to the larger file id).
    The route table is a fixed lookup, broadcast after a size check.
    """
    files = deliveries.select(
        "file_id", "modified_at", snake_key(F.col("file_name")).alias("_norm")
    )
    r = sized_broadcast(routes.select("prefix", "target", "keys"))
    matched = files.join(r, F.col("_norm").startswith(F.col("prefix")))
    best = matched.groupBy("file_id", "modified_at").agg(
        F.max_by(F.struct("target", "keys"), F.length("prefix")).alias("_r")
    )
    best = best.select("file_id", "modified_at", "_r.target", "_r.keys")
    newest = newest_per(best.select("target", "file_id", "modified_at"), ["target"])
    flag = newest.select("file_id", F.lit(True).alias("latest"))
    return best.join(flag, "file_id", "left").select(
        "file_id", "target", "keys", F.coalesce("latest", F.lit(False)).alias("latest")
    )


def delivery_catalog(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every delivery with its kind, batch date, and sheet and row counts."""
    per_file = sheet_rows.groupBy("file_id").agg(
        F.count_distinct("sheet_idx").alias("sheets"),
        F.count_distinct("sheet_idx", "row_idx").alias("rows"),
        F.bool_or(F.col("error").isNotNull()).alias("_err"),
    )
    d = deliveries.join(file_dates(deliveries), "file_id").join(per_file, "file_id", "left")
    return d.select(
        "file_id",
        F.coalesce(delivery_kind(F.col("file_name")), F.lit("other")).alias("kind"),
        "batch_date",
        F.coalesce("sheets", F.lit(0)).cast("long").alias("sheets"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("_err").isNull(), F.lit(None).cast("boolean"))
        .otherwise(~F.col("_err"))
        .alias("readable"),
    )


# Equivalent DuckDB SQL, over the tables as views under their names, for the newest
# delivery of each kind; tests compare latest_delivery with it.
LATEST_DELIVERY_SQL = """
WITH k AS (
  SELECT CASE
           WHEN lower(file_name) LIKE 'invariants%' THEN 'invariants'
           WHEN lower(file_name) LIKE 'extraction%' AND lower(file_name) LIKE '%.xlsx' THEN 'extraction'
           WHEN lower(file_name) LIKE 'stations%' THEN 'stations'
         END AS kind,
         file_id, file_name, modified_at
  FROM deliveries
)
SELECT kind, file_id, file_name, modified_at
FROM k
WHERE kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY modified_at DESC, file_id DESC) = 1
"""

# Equivalent DuckDB SQL for route_files: longest matching prefix, newest file per target.
ROUTE_FILES_SQL = """
WITH f AS (
  SELECT file_id, modified_at,
         trim(regexp_replace(strip_accents(lower(file_name)), '[^a-z0-9]+', '_', 'g'), '_') AS norm
  FROM deliveries
),
m AS (
  SELECT f.file_id, f.modified_at, r.target, r.keys, length(r.prefix) AS plen
  FROM f JOIN load_routes r ON starts_with(f.norm, r.prefix)
),
b AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY plen DESC) = 1
)
SELECT file_id, target, keys,
       row_number() OVER (PARTITION BY target ORDER BY modified_at DESC, file_id DESC) = 1 AS latest
FROM b
"""

"""Type-2 slowly changing history, computed set-wise.

Applying deliveries one after another to a type-2 table has a closed form:
per key, a delivery opens a version exactly when its values differ from the
key's previous observation (the current version for the first delivery), and
a version ends when the next one for its key opens. So the whole sequence of
deliveries is one shuffle by key and a pair of window functions, instead of a
loop of joins whose plan grows with the number of deliveries. A key holds at
most one observation per delivery, so no window partition grows with the
data.

Values are compared as trimmed, NFC-normalized, case-sensitive text with null
equal to ``''``. Versions carry the values as delivered.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetforge import presets as P
from sheetforge.functions.codes import station_key
from sheetforge.functions.text import unicode_trim
from sheetforge.session import materialize

HISTORY_COLUMNS = ["id", "station_key", *P.HISTORY_ATTRIBUTES, "is_current", "start_date", "end_date"]


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def canonical_text(df: DataFrame, cols: Sequence[str], prefix: str = "_c_") -> DataFrame:
    """Add ``prefix + col``: the text trimmed, NFC-normalized, null as ``''``.

    Only characters from U+0300 up can change under NFC, so rows with
    one take a Python branch and all others stay in the JVM; the two disjoint
    branches are stacked again.
    """
    trimmed = {f"{prefix}{c}": unicode_trim(F.coalesce(F.col(c), F.lit(""))) for c in cols}
    t = df.withColumns(trimmed)
    marked = F.lit(False)
    for c in cols:
        marked = marked | F.col(f"{prefix}{c}").rlike(r"[^\x{0}-\x{2FF}]")
    plain = t.filter(~marked)
    composed = t.filter(marked).withColumns({f"{prefix}{c}": _nfc(F.col(f"{prefix}{c}")) for c in cols})
    return plain.unionByName(composed)


def keyed_batch(updates: DataFrame, attrs: Sequence[str] = P.HISTORY_ATTRIBUTES) -> DataFrame:
    """Station rows with ``station_key``, null keys dropped, first line per key and file."""
    k = updates.filter(F.col("cost_center").isNotNull() & F.col("country_code").isNotNull())
    k = k.withColumn("station_key", station_key(F.col("country_code"), F.col("cost_center"), F.col("station_name")))
    first = k.groupBy("file_id", "station_key").agg(
        F.min_by(F.struct("line", *attrs), F.col("line")).alias("_r")
    )
    return first.select("file_id", "station_key", *[F.col(f"_r.{c}").alias(c) for c in ["line", *attrs]])


def init_history(batch: DataFrame, attrs: Sequence[str], key: str = "station_key") -> DataFrame:
    """An empty history for a table first loaded from ``batch``.

    The key and attributes keep the batch's types; the version id and the
    three validity columns are added. Nothing is read.
    """
    return batch.limit(0).select(
        F.lit(None).cast("long").alias("id"),
        F.col(key),
        *[F.col(a) for a in attrs],
        F.lit(None).cast("boolean").alias("is_current"),
        F.lit(None).cast("timestamp_ntz").alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
    )


def current_versions(history: DataFrame, key: str = "station_key") -> DataFrame:
    """The open version of each key; the latest start wins when several are open."""
    cur = history.filter(F.col("is_current"))
    attrs = [c for c in history.columns if c != key]
    best = cur.groupBy(key).agg(
        F.max_by(F.struct(*attrs), F.struct("start_date", "id")).alias("_r")
    )
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in attrs])


def _differ(prefix_a: str, prefix_b: str, attrs: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in attrs:
        cond = cond | (F.col(f"{prefix_a}{c}") != F.col(f"{prefix_b}{c}"))
    return cond


def version_events(
    history: DataFrame, batch: DataFrame, attrs: Sequence[str] = P.HISTORY_ATTRIBUTES, key: str = "station_key"
) -> DataFrame:
    """Observations of every key in delivery order with the versions they open.

    ``batch`` holds ``file_id, t, station_key, line`` and the attributes, one
    row per file and key. Returns the batch rows with ``opens`` (the row
    starts a version), ``had_version`` (the key had a version before it) and,
    for opening rows, ``ends_at``/``closed_by`` (the time and file of the
    next opening of the key).
    """
    seed = canonical_text(current_versions(history, key).select(key, *attrs), attrs)
    seed = seed.select(
        key,
        F.lit(0).alias("_obs"),
        F.lit(None).cast("timestamp_ntz").alias("t"),
        F.lit(None).cast("long").alias("file_id"),
        F.lit(None).cast("long").alias("line"),
        *[F.lit(None).cast("string").alias(c) for c in attrs],
        *[F.col(f"_c_{c}") for c in attrs],
    )
    obs = canonical_text(batch.select("file_id", "t", key, "line", *attrs), attrs)
    obs = obs.select(key, F.lit(1).alias("_obs"), "t", "file_id", "line", *attrs, *[f"_c_{c}" for c in attrs])
    ev = seed.unionByName(obs)
    w = Window.partitionBy(key).orderBy("_obs", "t", "file_id")
    ev = ev.withColumns({f"_p_{c}": F.lag(f"_c_{c}").over(w) for c in attrs})
    ev = ev.withColumn("_has_prev", F.lag("_obs").over(w).isNotNull())
    ev = ev.filter(F.col("_obs") == 1)
    opens = ~F.col("_has_prev") | _differ("_c_", "_p_", attrs)
    ev = ev.withColumn("opens", opens)
    w2 = Window.partitionBy(key).orderBy("t", "file_id")
    had = F.max(F.col("opens").cast("int")).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("_opened_before", F.coalesce(had, F.lit(0)) == 1)
    ev = ev.withColumn("had_version", F.col("_has_prev") | F.col("_opened_before"))
    return ev.drop(*[f"_c_{c}" for c in attrs], *[f"_p_{c}" for c in attrs], "_obs", "_has_prev", "_opened_before")


def apply_deliveries(
    history: DataFrame, batch: DataFrame, attrs: Sequence[str] = P.HISTORY_ATTRIBUTES, key: str = "station_key"
) -> tuple[DataFrame, DataFrame]:
    """(new history, per-file counts) after applying every delivery in ``batch``.

    Versions opened by the batch get ``id = xxhash64(key, start, file)``;
    existing rows keep theirs. Current versions of a key that changes are
    all closed at the key's first change. Counts hold ``file_id, inserted,
    closed``.
    """
    ev = version_events(history, batch, attrs, key)
    opened = ev.filter("opens")
    w = Window.partitionBy(key).orderBy("t", "file_id")
    opened = opened.withColumns(
        {"ends_at": F.lead("t").over(w), "closed_by": F.lead("file_id").over(w), "_first": F.row_number().over(w) == 1}
    )
    opened = materialize(opened)  # history and counts read it several times; without it each compares all deliveries again
    new_versions = opened.select(
        F.xxhash64(key, "t", "file_id").alias("id"),
        key,
        *attrs,
        F.col("ends_at").isNull().alias("is_current"),
        F.col("t").alias("start_date"),
        F.col("ends_at").alias("end_date"),
    )
    first_change = opened.filter("_first").select(
        key, F.col("t").alias("_close_t"), F.col("file_id").alias("_close_by")
    )
    h = history.select("id", key, *attrs, "is_current", "start_date", "end_date").join(first_change, key, "left")
    closes = F.col("is_current") & F.col("_close_t").isNotNull()
    kept = h.select(
        "id",
        key,
        *attrs,
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "start_date",
        F.when(closes, F.col("_close_t")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closes, F.col("_close_by")).alias("_closed_by"),
    )
    out = kept.drop("_closed_by").unionByName(new_versions)

    inserted = opened.groupBy("file_id").agg(F.count("*").alias("inserted"))
    closed_new = opened.filter(F.col("closed_by").isNotNull()).groupBy(F.col("closed_by").alias("file_id")).agg(
        F.count("*").alias("_c1")
    )
    closed_old = kept.filter(F.col("_closed_by").isNotNull()).groupBy(F.col("_closed_by").alias("file_id")).agg(
        F.count("*").alias("_c2")
    )
    counts = (
        inserted.join(closed_new, "file_id", "full")
        .join(closed_old, "file_id", "full")
        .select(
            "file_id",
            F.coalesce("inserted", F.lit(0)).alias("inserted"),
            (F.coalesce("_c1", F.lit(0)) + F.coalesce("_c2", F.lit(0))).alias("closed"),
        )
    )
    return out, counts


def classify_changes(history: DataFrame, batch: DataFrame, attrs: Sequence[str] = P.HISTORY_ATTRIBUTES) -> DataFrame:
    """Label each batch key ``new``, ``changed`` or ``unchanged`` against the current version.

    ``diff_columns`` lists the differing attributes in column order.
    """
    cur = canonical_text(current_versions(history).select("station_key", *attrs), attrs, "_h_")
    cur = cur.select("station_key", F.lit(True).alias("_known"), *[f"_h_{c}" for c in attrs])
    b = canonical_text(batch, attrs, "_b_")
    j = b.join(cur, "station_key", "left")
    diffs = F.array(*[F.when(F.col(f"_b_{c}") != F.col(f"_h_{c}"), F.lit(c)) for c in attrs])
    diffs = F.filter(diffs, lambda x: x.isNotNull())
    j = j.withColumn("diff_columns", F.when(F.col("_known").isNull(), F.array().cast("array<string>")).otherwise(diffs))
    change = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(F.size("diff_columns") > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("station_key", "line", change.alias("change"), "diff_columns")


def as_of_month_ends(history: DataFrame, first_month: str, last_month: str, attrs: Sequence[str]) -> DataFrame:
    """Versions valid at the last instant of each month in ``[first_month, last_month]``.

    Each version is expanded over the months it spans (a bounded generator,
    no join); ``month`` is the first day of the month. A version is valid at a
    month's last instant when it starts before the next month and ends at or
    after the next month's first instant (or is open).
    """
    lo = F.to_date(F.lit(first_month))
    hi = F.to_date(F.lit(last_month))
    start_m = F.greatest(F.trunc(F.to_date("start_date"), "month"), lo)
    # Valid at the end of month m requires end >= first instant of m + 1.
    end_m = F.least(F.coalesce(F.add_months(F.trunc(F.to_date("end_date"), "month"), -1), hi), hi)
    months = F.when(end_m >= start_m, F.sequence(start_m, end_m, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    ex = history.select(F.explode(months).alias("month"), "start_date", "end_date", "station_key", *attrs)
    nxt = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    valid = (F.col("start_date") < nxt) & (F.col("end_date").isNull() | (F.col("end_date") >= nxt))
    return ex.filter(valid).select("month", "station_key", *attrs)


def churn_monthly(history: DataFrame) -> DataFrame:
    """Per month and country: versions opened, versions closed, and keys seen for the first time.

    A key is new where it has a version that starts at its earliest start,
    once per month and country, however many versions start then.
    """
    earliest = F.min("start_date").over(Window.partitionBy("station_key"))
    h = history.withColumn("_new", F.when(F.col("start_date") == earliest, F.col("station_key")))
    month = lambda at: F.trunc(F.to_date(at), "month").alias("month")
    opened = h.select(month("start_date"), "country_code", F.lit(1).alias("_o"), F.lit(0).alias("_c"), "_new")
    closed = h.filter(F.col("end_date").isNotNull()).select(
        month("end_date"), "country_code", F.lit(0).alias("_o"), F.lit(1).alias("_c"), F.lit(None).alias("_new")
    )
    return opened.unionByName(closed).groupBy("month", "country_code").agg(
        F.sum("_o").cast("long").alias("opened"),
        F.sum("_c").cast("long").alias("closed"),
        F.count_distinct("_new").alias("new_keys"),
    )

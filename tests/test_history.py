"""Type-2 history: the set-wise load against a file-by-file replay."""

import datetime as dt
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.operators import history as H
from sheetforge.plans import warehouse as W
from sheetforge.sources.tables import Tables

ATTRS = list(P.HISTORY_ATTRIBUTES)


def canon(v):
    return unicodedata.normalize("NFC", (v or "").strip())


def key_of(r):
    cc = r["country_code"] or ""
    code = r["cost_center"] or ""
    name = r["station_name"] or ""
    usable = len(code) > 2 and code.lower() != cc.lower()
    return f"{cc}_{code if usable else name}"


def replay(history: pd.DataFrame, deliveries: pd.DataFrame, updates: pd.DataFrame) -> pd.DataFrame:
    """Apply each stations delivery in order, one row at a time."""
    rows = history.to_dict("records")
    files = deliveries[deliveries.file_name.str.lower().str.startswith("stations")]
    files = files.sort_values(["modified_at", "file_id"])
    upd = updates.drop_duplicates(["file_id", "line"])
    for f in files.itertuples():
        t = f.modified_at
        batch = upd[upd.file_id == f.file_id].sort_values("line")
        seen = set()
        for r in batch.to_dict("records"):
            if r["cost_center"] is None or r["country_code"] is None:
                continue
            k = key_of(r)
            if k in seen:
                continue
            seen.add(k)
            cur = [h for h in rows if h["station_key"] == k and h["is_current"]]
            if cur:
                latest = max(cur, key=lambda h: (h["start_date"], h["id"]))
                if all(canon(latest[a]) == canon(r[a]) for a in ATTRS):
                    continue
                for h in cur:
                    h["is_current"] = False
                    h["end_date"] = t
            rows.append(
                {"id": None, "station_key": k, **{a: r[a] for a in ATTRS}, "is_current": True,
                 "start_date": t, "end_date": None}
            )
    return pd.DataFrame(rows)


def normalize(df: pd.DataFrame) -> list:
    cols = ["station_key", *ATTRS, "is_current", "start_date", "end_date"]
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v for v in r))
    return sorted(out, key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_load_matches_replay(spark, data_root, scale):
    t = Tables(spark, f"{data_root}/{scale}")
    got, _ = W.load_station_history(t.deliveries, t.station_updates, t.station_history)
    got_pd = got.toPandas()
    want = replay(t.station_history.toPandas(), t.deliveries.toPandas(), t.station_updates.toPandas())
    assert len(got_pd) == len(want)
    g = normalize(got_pd)
    w = normalize(want)
    assert g == w
    assert got_pd["id"].is_unique


def test_three_batches(spark):
    # Invented rows: keys a-d with city changes, a null key and a decomposed accent.
    schema = "file_id long, line long, country_code string, cost_center string, station_name string, city string, segmentation string, management_method string"
    cc = "CM"
    rows = [
        (1, 0, cc, "a01", "A", "Douala", None, None),
        (1, 1, cc, "a01", "A", "Buea", None, None),
        (1, 2, cc, "b01", "B", None, None, None),
        (1, 3, cc, "c01", "C", "Kribi", None, None),
        (1, 4, cc, None, "E", "Limbe", None, None),
        (2, 0, cc, "a01", "A", "Garoua", None, None),
        (2, 1, cc, "b01", "B", "", None, None),
        (2, 2, cc, "d01", "D", "Edéa", None, None),
        (3, 0, cc, "a01", "A", " Garoua ", None, None),
        (3, 1, cc, "d01", "D", "Edéa", None, None),
    ]
    upd = spark.createDataFrame(rows, schema)
    files = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 15)), (2, dt.datetime(2025, 2, 15)), (3, dt.datetime(2025, 3, 15))],
        "file_id long, t timestamp_ntz",
    )
    empty = spark.createDataFrame(
        [], "id long, station_key string, " + ", ".join(f"{a} string" for a in ATTRS)
        + ", is_current boolean, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    batch = H.keyed_batch(upd).join(files, "file_id")
    hist, counts = H.apply_deliveries(empty, batch)
    h = hist.toPandas()
    assert len(h) == 5
    assert int(h.is_current.sum()) == 4
    a = h[h.station_key == "CM_a01"].sort_values("start_date")
    assert list(a.city) == ["Douala", "Garoua"]
    assert a.iloc[0].end_date == pd.Timestamp("2025-02-15")
    c = {r.file_id: (r.inserted, r.closed) for r in counts.collect()}
    assert c[1] == (3, 0)
    assert c[2] == (2, 1)
    assert 3 not in c or c[3] == (0, 0)


def test_reapplying_latest_delivery_changes_nothing(spark, small):
    t = Tables(spark, small)
    once, _ = W.load_station_history(t.deliveries, t.station_updates, t.station_history)
    once = spark.createDataFrame(once.toPandas(), once.schema)
    stations = t.deliveries.filter(F.lower("file_name").startswith("stations"))
    last = stations.orderBy(F.desc("modified_at"), F.desc("file_id")).limit(1)
    twice, counts = W.load_station_history(last, t.station_updates, once)
    assert counts.agg(F.sum("inserted")).first()[0] in (None, 0)
    assert twice.count() == once.count()
    cur = twice.filter("is_current").groupBy("station_key").count().filter("count > 1").count()
    assert cur == 0


def test_versions_are_compared_once_for_history_and_counts(spark):
    batch = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "a", 1, "x"), (2, dt.datetime(2024, 2, 1), "a", 1, "y")],
        "file_id long, t timestamp_ntz, k string, line long, status string",
    )
    history, counts = H.apply_deliveries(H.init_history(batch, ["status"], key="k"), batch, ["status"], key="k")
    for df in (history, counts):
        assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [(1, 1, 0), (2, 1, 1)]

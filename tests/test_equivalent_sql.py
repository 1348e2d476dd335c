"""Queries against their equivalent SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from sheetforge import runs
from sheetforge.plans.extract import EXTRACT_COUNTRIES_SQL, HEADER_ROWS_SQL, SHEET_REPORT_SQL
from sheetforge.plans.warehouse import CLASSIFY_CHANGES_SQL, CURRENT_STATIONS_SQL, STATION_KEYS_SQL
from sheetforge.sources.deliveries import LATEST_DELIVERY_SQL, ROUTE_FILES_SQL
from sheetforge.sources.tables import TABLES

CASES = {
    "latest_delivery": (runs.latest_delivery, LATEST_DELIVERY_SQL),
    "route_files": (runs.route_files, ROUTE_FILES_SQL),
    "station_keys": (runs.station_keys, STATION_KEYS_SQL),
    "current_stations": (runs.current_stations, CURRENT_STATIONS_SQL),
    "classify_changes": (runs.classify_changes, CLASSIFY_CHANGES_SQL),
    "header_rows": (runs.header_rows, HEADER_ROWS_SQL),
    "sheet_report": (runs.sheet_report, SHEET_REPORT_SQL),
    "extract_countries": (runs.extract_countries, EXTRACT_COUNTRIES_SQL),
}


def canon(v):
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    want = sorted((tuple(canon(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == want

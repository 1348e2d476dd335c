"""Reports and identity tables over two deliveries of one affiliate (stations invented for the test)."""

import datetime as dt

import pytest

from sheetforge import runs
from sheetforge.operators.lookups import whole_word_alias
from sheetforge.plans import extract as X

N = None
JAN, FEB = dt.datetime(2025, 1, 10), dt.datetime(2025, 2, 10)


def sheet(*stations):
    top = [N] * 5 + ["EP01", N, N, "EP11", N, N]
    head = ["Cost Center", "Name", "City", "Segmentation", "Management method", "Tank", "Year", "Amount", "Piping", "Year", "Amount"]
    return [top, head, *stations]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("affiliate"))
    january = sheet(
        ["NA000001", "Windhoek North", N, "Urban", "CO", "Compliant", N, N, "Compliant", N, N],
        ["NA000002", "Old Harbour", N, "Urban", "DO", "Non compliant", "2026", "900", N, N, N],
    )
    february = sheet(
        ["NA000001", "Windhoek North", N, "Urban", "CO", "Non compliant", "2027", "1 500", "Compliant", N, N],
        ["NA000002", "Old Harbour", N, "Urban", "DO", "Non compliant", "2026", "900", N, N, N],
        ["none", "Harbour", N, N, N, "Pending", N, N, N, N, N],
    )
    master = [
        ["Cost center", "Name", "Management method", "Affiliate"],
        ["NA-000001", "WINDHOEK-NORTH", "CO", "Namibia Energy"],
        ["NA-000009", "Old Harbour", "DO", "Namibia Energy"],
    ]
    questions = [["Cost center", "EP.11"], ["NA-000001", "no"]]
    rows = [
        (f, s, name, i, cells, N)
        for f, s, name, grid in [
            (1, 0, "Namibie", january), (2, 0, "Namibia", february), (4, 0, "HSE Invariants", master), (4, 1, "Questions", questions),
        ]
        for i, cells in enumerate(grid)
    ]
    # A later workbook without station rows does not replace the one before.
    rows.append((3, 0, "Namibia", N, N, N))
    files = [
        (1, "/in/na/202501/Invariants_1.xlsx", "Invariants_1.xlsx", JAN), (2, "/in/na/202502/Invariants_2.xlsx", "Invariants_2.xlsx", FEB),
        (3, "/in/na/202503/Invariants_3.xlsx", "Invariants_3.xlsx", dt.datetime(2025, 3, 10)),
        (4, "/in/x/202503/Extraction_1.xlsx", "Extraction_1.xlsx", dt.datetime(2025, 3, 11)),
    ]
    tables = {
        "deliveries": (files, "file_id long, path string, file_name string, modified_at timestamp_ntz"),
        "sheet_rows": (rows, "file_id long, sheet_idx int, sheet string, row_idx long, cells array<string>, error string"),
        "country_names": (
            [("NA", "NAM", "Namibia", N, N)],
            "alpha_2 string, alpha_3 string, name string, official_name string, common_name string",
        ),
        "country_aliases": ([("namibie", "NA", 1), ("namibia", "NA", 2)], "alias string, code string, priority int"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_compliance_rate_of_the_newest_workbook_with_rows(spark, folder):
    got = {tuple(r) for r in runs.compliance_rate_by_country_rule(spark, folder).collect()}
    assert got == {("NA", "EP01", 3, 2, 0, 0.0), ("NA", "EP11", 3, 1, 1, 1.0)}


def test_status_change_survives_a_renamed_sheet(spark, folder):
    got = runs.status_changes(spark, folder).collect()
    assert [tuple(r) for r in got] == [
        ("/in/na", "NA", "NA000001", "EP01", 1, 2, "Compliant", "Non compliant", 100, 0)
    ]


def test_doubtful_matches_are_listed(spark, folder):
    got = runs.station_match_review(spark, folder).collect()
    assert [(r.file_id, r.station_name, r.master_station_name, r.master_station_code, round(r.score, 1)) for r in got] == [
        (2, "Harbour", "Old Harbour", "NA-000009", 77.8)
    ]


def test_master_list_gains_unknown_stations_once(spark, folder):
    got = {(r.origin, r.file_id, r.row_idx, r.station_code) for r in runs.complete_master_list(spark, folder).collect()}
    assert got == {("master", 4, 1, "NA-000001"), ("master", 4, 2, "NA-000009"), ("register", 2, 3, "NA000002")}


def test_flat_source_has_master_identities_and_answers(spark, folder):
    rows = runs.compliance_datasource(spark, folder).collect()
    got = {(r.row_idx, r.invariant): (r.station_code, r.station_name, r.matched, r.status, r.score, r.year, r.cost) for r in rows}
    assert len(rows) == 6 and {r.country_name for r in rows} == {"Namibia"}
    assert got[2, "EP01"] == ("NA-000001", "WINDHOEK-NORTH", True, "Non compliant", 0, 2027, 1500.0)
    assert got[2, "EP11"] == ("NA-000001", "WINDHOEK-NORTH", True, "0", 0, N, N)
    # The master lacks this code, but has the name in the same country.
    assert got[3, "EP01"] == ("NA-000009", "Old Harbour", True, "Non compliant", 0, 2026, 900.0)
    assert got[4, "EP01"][3:5] == ("Pending", N)


def test_longest_whole_alias_wins(spark):
    aliases = spark.createDataFrame([("niger", "NE", 1), ("nigeria", "NG", 2), ("guinea", "GN", 1), ("equatorial guinea", "GQ", 9)], "alias string, code string, priority int")
    texts = spark.createDataFrame([("Nigeria Ltd",), ("Equatorial-Guinea (Energy)",), ("(Niger)",), ("Nigerian",), (N,)], "affiliate string")
    got = {r.affiliate: r.country_code for r in whole_word_alias(texts, "affiliate", aliases).collect()}
    assert got == {"Nigeria Ltd": "NG", "Equatorial-Guinea (Energy)": "GQ", "(Niger)": "NE", "Nigerian": "", N: ""}


def test_no_usable_sheet_is_an_error(spark, folder):
    i = runs.Inputs(spark, folder)
    other = i.t.sheet_rows.filter("file_id = 4 or row_idx is null")
    X.require_country_sheets(i.t.deliveries, other, i.lookups, with_rows=False)
    with pytest.raises(ValueError, match="has rows"):
        X.require_country_sheets(i.t.deliveries, other, i.lookups)
    with pytest.raises(ValueError, match="names a country"):
        X.require_country_sheets(i.t.deliveries, other.filter("file_id = 4"), i.lookups, with_rows=False)

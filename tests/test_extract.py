"""Extraction from hand-built workbooks (rows invented for the test)."""

import datetime as dt
import tempfile

import pytest

from sheetforge import runs
from sheetforge.plans import enrich as EN
from sheetforge.plans import extract as X
from sheetforge.plans.reports import in_newest

GRID = "file_id long, sheet_idx int, sheet string, row_idx long, cells array<string>, error string"
DELIV = "file_id long, path string, file_name string, modified_at timestamp_ntz, length long"
N = None


def cameroun_rows():
    cols = [
        ["Revue 2025", N, "Cost Center", "CM001", "CM002", N, N],
        [N, N, "Name", "Étoile Nord", "Marché Sud", N, "Port Vieux"],
        [N, N, "City", "Douala", "Yaoundé", N, "Kribi"],
        [N, N, "Segmentation", "Urban", "Rural", N, "Urban"],
        [N, N, "Management method", "CO", "DO", N, "CO"],
        [N, "EP01", "Tank", "Compliant", "Non conforme", N, "Compliant"],
        [N, N, "Year of compliance", "2024", "2027", N, N],
        [N, N, "Cost estimate", "0", "900", N, N],
        [N, "EP11", "Piping", "Non compliant", "Conforme", N, N],
        [N, N, "Year of compliance", "2026", N, N, N],
        [N, N, "Cost estimate", "1500", N, N, N],
        [N, "AFR01", "Fence", "Compliant", N, N, N],
        [N, N, "Year of compliance", N, N, N, N],
        [N, N, "Cost estimate", N, N, N, N],
        [N, "Suivi", "Notes", "ok", N, N, N],
    ]
    return [[c[r] for c in cols] for r in range(7)]


@pytest.fixture(scope="module")
def invariants(spark):
    rows = [(1, 0, "Summary", 0, ["x"], N)]
    rows += [(1, 1, "Cameroun", i, r, N) for i, r in enumerate(cameroun_rows())]
    rows += [(1, 2, "Namibie", N, N, N)]
    rows += [(2, N, N, N, N, "bad zip")]
    grid = spark.createDataFrame(rows, GRID)
    d = spark.createDataFrame(
        [(1, "/in/Invariants_A.xlsx", "Invariants_A.xlsx", dt.datetime(2025, 1, 1), 1),
         (2, "/in/Invariants_B.xlsx", "Invariants_B.xlsx", dt.datetime(2025, 1, 2), 1)],
        DELIV,
    )
    names = spark.createDataFrame(
        [("CM", "CMR", "Cameroon", N, N), ("NA", "NAM", "Namibia", N, N)],
        "alpha_2 string, alpha_3 string, name string, official_name string, common_name string",
    )
    aliases = spark.createDataFrame([("cameroun", "CM", 1), ("namibie", "NA", 2)], "alias string, code string, priority int")
    return d, grid, X.Lookups(names, aliases)


def test_stations(invariants):
    d, g, lk = invariants
    st = X.extract_stations(d, g, lk).orderBy("row_idx").collect()
    assert [r.row_idx for r in st] == [3, 4, 6]
    assert {r.country_code for r in st} == {"CM"}
    assert st[0].station_name == "Étoile Nord"
    assert st[2].cost_center is None


def test_study_blocks(invariants):
    d, g, lk = invariants
    study = X.Study(d, g, lk)
    rows = {(r.cost_center, r.invariant, r.status) for r in study.study().collect()}
    assert rows == {
        ("CM001", "EP01", "Compliant"),
        ("CM001", "EP11", "Non compliant"),
        ("CM002", "EP01", "Non conforme"),
        ("CM002", "EP11", "Conforme"),
    }
    blocks = {r.invariant: r.kept for r in study.sheet_blocks().collect()}
    assert blocks == {"EP01": True, "EP11": True, "AFR01": False}
    u = {(r.cost_center if hasattr(r, "cost_center") else None, r.block): (r.year, r.cost) for r in study.unpivot().collect()}
    assert (None, 1) in u or len(u) == 4


def test_countries_and_report(invariants):
    d, g, lk = invariants
    c = {(r.country, r.country_code) for r in X.extract_countries(d, g, lk).collect()}
    assert c == {("Cameroun", "CM"), ("Namibie", "NA")}
    rep = {(r.file_id, r.sheet_idx): r.status for r in X.sheet_report(d, g, lk).collect()}
    assert rep[(1, 0)] == "not_country"
    assert rep[(1, 1)] == "used"
    assert rep[(1, 2)] == "empty"
    assert rep[(2, None)] == "unreadable"


@pytest.fixture(scope="module")
def extraction(spark):
    master = [
        ["Affiliate", "Cost Center", "Name", "Management method"],
        ["Retail Gabon", "GA-001", "Centre Ville", "DO"],
        ["Retail Cameroun", "CM-001", "Etoile Nord", "CO"],
        ["Retail Cameroun", "CM-003", "Vieux Port", "CO"],
        ["Retail Cameroun", "CM-004", "Marché Sud", "DO"],
    ]
    questions = [
        ["Station Code", "D.02", "EP11"],
        ["CM001", "Non", "No"],
        ["CM002", "maybe", "Yes"],
        ["CM008", "Y", N],
        ["CM009", N, "oui"],
        [N, "Yes", N],
    ]
    insp = [
        ["Affiliate", "Sub-Zone", "Inspection count"],
        ["Retail Cameroun", "West", "4"],
        ["Retail Cameroun", "West", "9"],
        ["Retail Gabon", N, "2.0"],
    ]
    rows = [(5, 0, "HSE Invariants", i, r, N) for i, r in enumerate(master)]
    rows += [(5, 1, "Questions", i, r, N) for i, r in enumerate(questions)]
    rows += [(5, 2, "Inspections", i, r, N) for i, r in enumerate(insp)]
    return rows


def test_extraction_sheets(spark, extraction):
    g = spark.createDataFrame(extraction, GRID)
    d = spark.createDataFrame(
        [(5, "/x/Extraction_15_10_25.xlsx", "Extraction_15_10_25.xlsx", dt.datetime(2025, 11, 1), 1)], DELIV
    )
    aliases = spark.createDataFrame(
        [("cameroun", "CM", 1), ("gabon", "GA", 2)], "alias string, code string, priority int"
    )
    lk = X.Lookups(spark.createDataFrame([], "alpha_2 string, alpha_3 string, name string, official_name string, common_name string"), aliases)
    m = X.extract_master(d, g, lk).orderBy("row_idx").collect()
    assert [r.station_code for r in m] == ["GA-001", "CM-001", "CM-003", "CM-004"]
    assert [r.country_code for r in m] == ["GA", "CM", "CM", "CM"]
    assert m[0].batch_date == dt.date(2025, 10, 15)
    a = {r.station_code: (r.status, r.d_02, r.ep11) for r in X.extract_answers(d, g).collect()}
    assert a == {"CM001": (100, 1, None), "CM008": (0, 0, None), "CM009": (100, None, 100)}
    ins = X.extract_inspections(d, g, lk).orderBy("row_idx").collect()
    assert [(r.sub_zone, r.inspection_count) for r in ins] == [("West", 4), ("West", 9), (None, 2)]


def test_enrich(spark, extraction):
    g = spark.createDataFrame(extraction, GRID)
    d = spark.createDataFrame(
        [(5, "/x/Extraction_15_10_25.xlsx", "Extraction_15_10_25.xlsx", dt.datetime(2025, 11, 1), 1)], DELIV
    )
    study = spark.createDataFrame(
        [(1, 1, 3, 1, "CM", "CM001", "EP01", "Compliant"), (1, 1, 3, 2, "CM", "CM001", "EP11", "Non compliant"),
         (1, 1, 4, 1, "CM", "CM002", "EP01", "Non conforme"), (1, 1, 4, 2, "CM", "CM002", "ep11", "Conforme")],
        "file_id long, sheet_idx int, row_idx long, block int, country_code string, cost_center string, invariant string, status string",
    )
    answers = X.extract_answers(d, g)
    out = {(r.cost_center, r.invariant): (r.status, r.d_02) for r in EN.enrich_study(study, answers, d).collect()}
    assert out[("CM001", "EP11")] == ("100", 1)
    assert out[("CM002", "ep11")] == (None, None)
    assert out[("CM001", "EP01")] == ("Compliant", None)
    stats = EN.enrichment_stats(EN.enrich_study(study, answers, d), answers, d).first()
    assert (stats.answers, stats.ep11_rows, stats.scored, stats.scored_d02, stats.scored_ep11) == (3, 2, 1, 1, 0)


def test_sheet_rows_are_not_shuffled_to_their_layout(spark):
    from sheetforge.operators.layout import data_rows

    grid = spark.createDataFrame([(1, 0, i, ["a"]) for i in range(3)], "file_id long, sheet_idx int, row_idx long, cells array<string>")
    layout = spark.createDataFrame([(1, 0, 0)], "file_id long, sheet_idx int, header_idx long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = data_rows(grid, layout, [])
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture(scope="module")
def two_months(spark, extraction):
    """A delivery folder with an older and a newer workbook of each kind, of equal content."""
    station = [["Cost Center", "Name", "City", "Segmentation", "Management method", "EP01 | Tank", "Year", "Cost"],
               ["CM001", "Étoile Nord", "Douala", "Urban", "CO", "Compliant", "2024", "0"]]
    rows = [(f, 0, "Cameroun", i, r, N) for f in (1, 2) for i, r in enumerate(station)]
    rows += [(f, *r[1:]) for f in (5, 6) for r in extraction]
    names = {1: "Invariants_10.xlsx", 2: "Invariants_11.xlsx", 5: "Extraction_10.xlsx", 6: "Extraction_11.xlsx"}
    files = [(f, f"/x/{n}", n, dt.datetime(2025, 10 + (f in (2, 6)), 1), 1) for f, n in names.items()]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    country = "alpha_2 string, alpha_3 string, name string, official_name string, common_name string"
    for name, data, schema in [
        ("deliveries", files, DELIV), ("sheet_rows", rows, GRID),
        ("country_names", [("CM", "CMR", "Cameroun", N, N)], country),
        ("country_aliases", [("cameroun", "CM", 1)], "alias string, code string, priority int"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _files(df):
    return {r.file_id for r in df.select("file_id").distinct().collect()}


def test_only_the_newest_master_list_is_extracted(spark, two_months, monkeypatch):
    read, extract = [], X.extract_master
    monkeypatch.setattr(X, "extract_master", lambda d, rows, lk: read.append(_files(rows)) or extract(d, rows, lk))
    master = runs.Inputs(spark, two_months).master
    assert _files(master) == {6} and master.count() == 4
    assert read == [{6}]


def test_newest_sheets_are_picked_without_moving_sheet_rows(spark, two_months):
    t = runs.Inputs(spark, two_months).t
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = in_newest(t.sheet_rows, t.deliveries, t.sheet_rows)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert _files(rows) == {2} and rows.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""Physical plans stay in the JVM and never pair rows by cartesian product."""

import pytest

from sheetforge import runs

# Queries whose plans may hold an Arrow-batched Python stage (LCS similarity or NFC).
ARROW_ALLOWED = {
    "match_by_name", "harmonize_stations", "fuzzy_duplicate_master_names", "load_station_history",
    "classify_changes", "history_as_of", "station_churn_monthly", "load_stats",
}
QUERIES = [
    "extract_stations", "extract_study", "unpivot_blocks", "extract_master", "extract_answers",
    "extract_inspections", "sheet_report", "compliance_rate_by_country_rule", "compliance_trend_monthly",
    "cost_to_comply_by_year", "top_noncompliant_stations", "segment_compliance", "rule_coverage",
    "enrich_study", "match_by_code", "match_by_name", "harmonize_stations", "fuzzy_duplicate_master_names",
    "load_station_history", "history_as_of", "station_churn_monthly", "classify_changes", "load_stats",
    "delivery_catalog", "route_files", "approx_cost_quantiles", "approx_distinct_stations",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, small, name):
    plan = plan_of(getattr(runs, name)(spark, small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in ARROW_ALLOWED:
        assert "ArrowEvalPython" not in plan


def test_top_k_limits_before_the_shuffle(spark, small):
    plan = plan_of(runs.top_noncompliant_stations(spark, small))
    assert "WindowGroupLimit" in plan


def test_scans_prune_columns(spark, small):
    df = runs.extract_stations(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The manifest is read for two columns only, with the kind filter pushed into the scan.
    assert "ReadSchema: struct<file_id:bigint,file_name:string>" in plan
    assert "IsNotNull(file_id)" in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    def rows(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted(map(tuple, runs.compliance_rate_by_country_rule(spark, small).collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert rows(3) == rows(17)

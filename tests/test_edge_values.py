"""Values that are easy to get wrong: overlaps, line breaks, accents, suffixes, long chains."""

import datetime

from pyspark.sql import functions as F

from sheetforge.functions.codes import alnum_code
from sheetforge.functions.dates import name_date
from sheetforge.functions.scores import decimal_amount, whole_number
from sheetforge.operators.clusters import identity_clusters
from sheetforge.operators.components import connected_components
from sheetforge.operators.history import canonical_text, churn_monthly
from sheetforge.operators.layout import block_domain, rule_id


def value(spark, text, f):
    return spark.createDataFrame([(text,)], "x string").select(f(F.col("x")).alias("y")).first().y


def test_text_values(spark):
    assert value(spark, "Extraction_2_15_10_25.xlsx", name_date) == datetime.date(2025, 10, 15)
    assert value(spark, "2025_12_31.xlsx", name_date) == datetime.date(2025, 12, 31)
    assert value(spark, "EP11 | first\nsecond", block_domain) == "first\nsecond"
    assert value(spark, "Rule-7 | x", lambda c: rule_id(c, F.lit(1))) == "7"
    assert value(spark, "é-12 b", alnum_code) == "É12B"
    assert [value(spark, x, whole_number) for x in ("2025.0", "2025d", "Infinity", " 7 ", None)] == [2025, None, None, 7, None]
    assert [value(spark, x, decimal_amount) for x in ("1 200", "12f", "Infinity", "-2.5")] == [1200.0, None, None, -2.5]


def test_kelvin_sign_is_normalized(spark):
    rows = canonical_text(spark.createDataFrame([("\u212a",), ("K",), ("é",)], "x string"), ["x"]).collect()
    assert sorted(r._c_x for r in rows) == ["K", "K", "é"]


def test_long_chains_end_in_one_group(spark):
    n = 230
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(n + 1)} | {1000: 1000, 1001: 1000}
    # Each row shares its code with the next one and its name with the one before.
    rows = [(1, 0, i, "CM", f"c{(i + 1) // 2}", f"n{i // 2}") for i in range(n)] + [(2, 0, 0, "CM", "", None)]
    keyed = spark.createDataFrame(rows, "file_id long, sheet_idx int, row_idx long, norm_country string, digits_code string, norm_name string")
    sizes = {(r.cluster_file_id, r.cluster_row_idx, r["size"]) for r in identity_clusters(keyed).collect()}
    assert sizes == {(1, 0, n), (2, 0, 1)}


def test_versions_with_equal_starts_count_one_new_station(spark):
    t = datetime.datetime(2025, 1, 5)
    rows = [(1, "CM_1", "CM", t, None), (2, "CM_1", "CM", t, None)]
    out = churn_monthly(spark.createDataFrame(rows, "id long, station_key string, country_code string, start_date timestamp, end_date timestamp"))
    assert 1 in out.first().asDict().values() and 2 in out.first().asDict().values()

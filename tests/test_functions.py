"""Column functions on small hand-written inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetforge.functions.codes import digits_code, pad_code, station_key
from sheetforge.functions.dates import name_date
from sheetforge.functions.scores import score_status
from sheetforge.functions.text import fold_compact, fold_country, fold_label, normalize_match_text, sanitize_name
from sheetforge.operators.layout import rule_id
from sheetforge.operators.history import canonical_text
from sheetforge.plans.extract import _unique_names


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first().o


def test_folds(spark):
    s = "Côte-d’Ivoire"
    assert one(spark, normalize_match_text(F.col("v")), s) == "cote d ivoire"
    assert one(spark, fold_label(F.col("v")), s) == "cote d’ivoire"
    assert one(spark, fold_compact(F.col("v")), s) == "cote-divoire"
    assert one(spark, fold_country(F.col("v")), s) == "cote d'ivoire"


def test_codes(spark):
    assert one(spark, digits_code(F.col("v")), "CM-007") == "007"
    assert one(spark, digits_code(F.col("v")), "ABC") == ""
    assert one(spark, pad_code(digits_code(F.col("v")), 4), "7") == "0007"
    assert one(spark, pad_code(digits_code(F.col("v")), 4), "12345") == "12345"


def test_station_key(spark):
    df = spark.createDataFrame(
        [("CM", "CM001", "Port"), ("CM", "12", "Port"), (None, "1234", "Port"), ("CM", "cm", "Port")],
        "c string, k string, n string",
    )
    got = [r.o for r in df.select(station_key(F.col("c"), F.col("k"), F.col("n")).alias("o")).collect()]
    assert got == ["CM_CM001", "CM_Port", "_1234", "CM_Port"]


def test_rule_ids(spark):
    df = spark.createDataFrame([("Rule EP01", 1), ("Rule 7", 1), ("Tanks", 3), ("EP11 | Piping", 2)], "h string, b int")
    got = [r.o for r in df.select(rule_id(F.col("h"), F.col("b")).alias("o")).collect()]
    assert got == ["EP01", "7", "Inv03", "EP11"]


@pytest.mark.parametrize(
    "name,want",
    [
        ("x_12-10-2025", dt.date(2025, 10, 12)),
        ("x_2025_10_12", dt.date(2025, 10, 12)),
        ("x_20251021", dt.date(2025, 10, 21)),
        ("x_2025.10.21", dt.date(2025, 10, 21)),
        ("x_21102025", dt.date(2025, 10, 21)),
        ("Extraction_15_10_25.xlsx", dt.date(2025, 10, 15)),
        ("x", None),
        ("x_99999999", None),
    ],
)
def test_name_dates(spark, name, want):
    assert one(spark, name_date(F.col("v")), name) == want


def test_status_scores(spark):
    df = spark.createDataFrame([("Conforme",), ("NON COMPLIANT",), ("non-compliant",), (" compliant ",), (None,), ("100",)], "v string")
    assert [r.o for r in df.select(score_status(F.col("v")).alias("o")).collect()] == [100, 0, None, 100, None, None]


def test_canonical_text(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "Edéa"), (5, "Edéa")], "i int, v string")
    got = {r.i: r._c_v for r in canonical_text(df, ["v"]).collect()}
    assert got[1] == got[2] == got[3] == ""
    assert got[4] == got[5] == "Edéa"


def test_sanitize_and_unique(spark):
    df = spark.createDataFrame([(["Sub-Zone", "D.02", "Coût (%)", "2025 Score", None, "a", "a", "a_1"],)], "h array<string>")
    names = df.select(_unique_names(F.transform("h", sanitize_name)).alias("o")).first().o
    assert names == ["sub_zone", "d_02", "cout", "c_2025_score", "col", "a", "a_1", "a_1_1"]


def test_accents_and_blanks_around_any_text(spark):
    from sheetforge.functions.text import clean_cell, strip_accents

    texts = ["plain", "\u00e9t\u00e9 \ufb01n\u2026", "e\u0301", "\u00a0 a\tb\n c \u2003", " \t\u00a0", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_accents(F.col("t")), clean_cell(F.col("t"))).collect()
    assert [r[0] for r in got][:3] == ["plain", "ete fin...", "e"]
    assert [r[1] for r in got][3:] == ["a\tb\n c", None, None, None]


def test_every_white_space_character_is_trimmed(spark):
    from sheetforge.functions.text import unicode_trim

    blanks = [chr(c) for c in range(0x3001) if chr(c).isspace() and c not in range(0x1C, 0x20)]
    texts = [b + "a" + b + "b" + b for b in blanks] + ["\u200ba\u200b", "\x1ca"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(unicode_trim(F.col("t"))).collect()]
    assert got == ["a" + b + "b" for b in blanks] + ["\u200ba\u200b", "\x1ca"]


def test_country_spellings_read_and_fold_the_names_once(spark):
    from sheetforge.operators.lookups import country_spellings

    names = spark.createDataFrame(
        [("C\u00f4te d'Ivoire", None, "Ivory Coast", "CI", "CIV"), ("Mali", "Republic of Mali", " ", "ML", "MLI")],
        "name string, official_name string, common_name string, alpha_2 string, alpha_3 string",
    )
    aliases = spark.createDataFrame([("RCI", "CI", 2), ("mali", "XX", 1)], "alias string, code string, priority int")
    got = country_spellings(names, aliases)
    assert {tuple(r) for r in got.collect()} == {
        ("cote d'ivoire", "CI"), ("ivory coast", "CI"), ("ci", "CI"), ("civ", "CI"), ("rci", "CI"),
        ("mali", "ML"), ("republic of mali", "ML"), ("ml", "ML"), ("mli", "ML"),
    }
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 2  # one read of each table

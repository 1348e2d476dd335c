"""Models trained on the tables, judged on rows they did not learn from."""

import base64
import random
import zlib

from pyspark.sql import functions as F

from sheetforge.llm import language, quality


def test_quality_of_held_out_documents(spark, medium):
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    rows = quality.score_quality(docs, labels).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    unseen = [r for r in rows if r.held_out and r.quality is not None]
    assert sum(r.predicted == r.quality for r in unseen) / len(unseen) > 0.95
    # Labels of held-out rows change nothing.
    swapped = labels.withColumn("quality", F.when(quality.held_out("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert {r.doc_id: r.score for r in quality.score_quality(docs, swapped).collect()}[rows[0].doc_id] == rows[0].score


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (None, "a b", 9), (4, "x" * 300_000, 9)], "doc_id long, text string, quality int")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, none).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (4, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, some).collect())
    assert quality.score_quality(docs.limit(0), some).collect() == []


def test_language_of_unlabelled_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").filter("length(text) > 60")
    rows = language.identify(language.of_documents(docs, F.col("doc_id")), docs.filter("doc_id % 2 = 0").select("text", "lang"))
    unseen = rows.withColumnRenamed("id", "doc_id").join(docs.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(r.language == r.lang for r in unseen) / len(unseen) > 0.97
    assert sum(r.accepted for r in unseen) / len(unseen) > 0.99


def test_unknown_languages_and_junk_are_rejected(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").filter("length(text) > 400")
    r = random.Random(5)
    # Made-up junk: random bytes as base64.
    junk = [(-i, base64.b64encode(r.randbytes(300)).decode(), None, "src0", 400) for i in range(1, 21)]
    rows = docs.union(spark.createDataFrame(junk, docs.schema))
    for unknown in ("de", "es"):
        labels = docs.filter(F.col("lang") != unknown).select("text", "lang")
        found = language.identify(language.of_documents(rows, F.col("doc_id")), labels).withColumnRenamed("id", "doc_id").join(rows, "doc_id").collect()
        share = lambda kept: sum(x.accepted for x in kept) / len(kept)
        assert share([x for x in found if x.lang == unknown]) < 0.05
        assert share([x for x in found if x.lang not in (unknown, None)]) > 0.99
        assert not any(x.accepted for x in found if x.doc_id < 0)
    left = {x.doc_id for x in language.in_known_language(rows.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))).collect()}
    assert min(left) >= 0 and len(left & {x.doc_id for x in docs.filter("lang = 'de'").collect()}) < 5


def test_texts_in_two_known_languages_stay(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").filter("length(text) > 1000")
    some = {x: docs.filter(F.col("lang") == x).orderBy("doc_id").limit(20).collect() for x in ("en", "fr")}
    both = [(i, a.text[:1000] + " " + b.text[:1000], None, None, None) for i, (a, b) in enumerate(zip(*some.values()))]
    rows = spark.createDataFrame(both, "id long, text string, host string, suffix string, declared string")
    assert all(x.accepted for x in language.identify(rows, docs.select("text", "lang")).collect())


def test_other_evidence_decides_short_texts(spark):
    # Made-up words: "la" occurs in both languages.
    texts = spark.createDataFrame([("la casa blanca y la otra", "es")] * 5 + [("la maison verte et la rue", "fr")] * 5, "text string, lang string")
    rows = [(i, "la maison et la rue verte", "fr.example", "example", "fr") for i in range(20)] + [(i, "la casa y la otra blanca", "es.example", "example", "es") for i in range(20, 40)]
    rows += [(100, "la", "fr.example", "example", None), (101, "la", "es.example", "example", None), (102, "la", None, None, "fr"), (103, "la", None, None, "es"), (104, None, "es.example", None, None), (105, "12 34", None, None, "es")]
    out = {r.id: r for r in language.identify(spark.createDataFrame(rows, "id long, text string, host string, suffix string, declared string"), texts).collect()}
    assert [out[i].language for i in range(100, 106)] == ["fr", "es", "fr", "es", None, None]
    assert [out[i].accepted for i in range(100, 106)] == [True] * 4 + [False] * 2


def test_pages_and_missing_labels(spark):
    page = [(1, "https://www.a.example.fr:80/x", '<!DOCTYPE html><HTML lang="FR-fr"><script>var a="<p>";</script><p>bonjour &amp; &eacute;t&#233;</p>'), (2, None, None)]
    rows = language.of_pages(spark.createDataFrame(page, "page_id long, url string, html string"), F.col("page_id"))
    one, two = rows.orderBy("id").collect()
    assert (one.host, one.suffix, one.declared, one.text.split()) == ("www.a.example.fr", "fr", "fr", ["bonjour", "&", "été"]) and not any(two[1:])
    docs = spark.createDataFrame([(1, "abc", None, "s"), (2, None, None, None), (None, "!", None, None)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in language.in_known_language(docs).collect()} == {1}
    assert language.in_known_language(docs.limit(0)).collect() == []

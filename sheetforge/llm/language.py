"""Language of texts, from several kinds of evidence.

Three-byte sequences tell how likely a text is in each language. Web pages
also declare a language in their markup, and their address and host have a
history: other texts from the same host, or with the same address suffix, are
mostly in one language. How much each of these says is counted over the whole
corpus by grouped aggregation. A host with few texts leans on its suffix, and
a suffix on the corpus. Bayes' rule then combines everything.

Bayes' rule only compares the known languages with each other. Whether a text
is in any of them shows in how well its sequences fit: the labelled texts of a
language tell what is usual there.
"""

from __future__ import annotations

import html
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetforge.session import stored

BUCKETS = 1 << 15
# Neighbouring sequences overlap, so each counts for a third.
TEXT_WEIGHT = 1 / 3
PRIOR_TEXTS = 10.0
# Sequences judged together, so that a text may change from one known language to another.
PASSAGE = 128
# Long texts of one language still differ by topic and style, as if they were samples of 75 sequences.
STYLE = 1 / 25
# How badly a text may fit before anything is known about labelled texts, in standard deviations.
USUAL_MISFIT = 5.0


def buckets(text: bytes) -> np.ndarray:
    """Hashed three-byte sequences, ASCII letters in lower case, without those of digits and symbols alone."""
    x = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.int32)
    if len(x) < 3:
        return np.empty(0, np.int32)
    letter = ((x >= 97) & (x <= 122)) | (x >= 128)
    some = letter[:-2] | letter[1:-1] | letter[2:]
    return (((x[:-2] * 961 + x[1:-1] * 31 + x[2:]) * 40503) >> 3)[some] % BUCKETS


class Model:
    """How likely sequences are in each language, from their counts (languages x buckets)."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.totals = counts.sum(axis=1)
        logs = np.log((counts + 0.5) / (self.totals + 0.5 * BUCKETS)[:, None])
        self.logs = logs.T.astype(np.float32)
        self.mean = (counts * logs).sum(axis=1) / self.totals
        # Few texts hold few different sequences and would understate the spread.
        self.spread = np.maximum(np.sqrt((counts * (logs - self.mean[:, None]) ** 2).sum(axis=1) / self.totals), 1.0)

    def judge(self, found: np.ndarray, taught: int | None = None) -> tuple[np.ndarray, float]:
        """Log-likelihood per language, and how much worse than usual the passages fit the language nearest to each.

        A text that taught language ``taught`` is judged there as if it had not.
        """
        own = None if taught is None else np.bincount(found, minlength=BUCKETS)
        likely, fit = np.zeros(len(self.mean)), 0.0
        for part in np.array_split(found, len(found) // 65536 + 1):
            logs = self.logs[part]
            if own is not None:
                logs[:, taught] = np.log((self.counts[taught, part] - own[part] + 0.5) / (self.totals[taught] - len(found) + 0.5 * BUCKETS))
            starts = np.arange(0, len(part), PASSAGE)
            sums = np.add.reduceat(logs, starts, axis=0, dtype=np.float64)
            sizes = np.diff(np.append(starts, len(part)))
            likely += sums.sum(axis=0)
            fit += ((sums - sizes[:, None] * self.mean) / self.spread).max(axis=1).sum()
        return likely * TEXT_WEIGHT, float(-fit / len(found) / np.sqrt(1 / (len(found) * TEXT_WEIGHT) + STYLE))


def labelled(texts: DataFrame) -> DataFrame:
    return texts.filter("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("text"))


def train(texts: DataFrame) -> tuple[list[str], Model | None]:
    """Languages and their model, counted over all of ``texts(text, lang)`` with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                found = buckets(text.as_py())
                total.setdefault(lang, np.zeros(BUCKETS, np.int64))
                if len(found) > BUCKETS // 8:
                    total[lang] += np.bincount(found, minlength=BUCKETS)
                else:
                    np.add.at(total[lang], found, 1)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    counts = labelled(texts).mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts.lang.unique())
    table = np.zeros((len(langs), BUCKETS))
    table[[langs.index(x) for x in counts.lang], counts.bucket] = counts.n
    return langs, Model(table) if langs else None


def usual_misfits(texts: DataFrame, langs: list[str], model: Broadcast) -> list[float]:
    """How badly a text may fit each language: twice as badly as all but a twentieth of its labelled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = {lang: i for i, lang in enumerate(langs)}
        for b in batches:
            rows = [(lang, buckets(text.as_py())) for lang, text in zip(b.column(0).to_pylist(), b.column(1))]
            rows = [(lang, model.value.judge(found, at[lang])[1]) for lang, found in rows if len(found)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())], ["lang", "misfit"])

    seen = labelled(texts).mapInArrow(run, "lang string, misfit double").groupBy("lang")
    found = {r.lang: (r.n, max(r.most, 0.0)) for r in seen.agg(F.count("*").alias("n"), F.percentile_approx("misfit", 0.95).alias("most")).collect()}
    return [(n * 2 * most + PRIOR_TEXTS * USUAL_MISFIT) / (n + PRIOR_TEXTS) for n, most in (found[x] for x in langs)]


def text_evidence(rows: DataFrame, model: Broadcast) -> DataFrame:
    """``rows(id, host, suffix, declared, text)`` with ``text`` replaced by a log-likelihood per language and the misfit; null without letters."""
    names = ["id", "host", "suffix", "declared"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            likely, misfit = [], []
            for text in b.column(4):
                found = buckets(text.as_py() or b"")
                logs, worse = model.value.judge(found) if len(found) else (None, None)
                likely.append(logs)
                misfit.append(worse)
            yield pa.RecordBatch.from_arrays([*b.columns[:4], pa.array(likely, pa.list_(pa.float64())), pa.array(misfit, pa.float64())], [*names, "likely", "misfit"])

    kinds = {f.name: f.dataType for f in rows.schema}
    schema = ", ".join(f"{n} {kinds[n].simpleString()}" for n in names) + ", likely array<double>, misfit double"
    return rows.select(*names, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def softmax(logs: Column) -> Column:
    shares = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, y: a + y))


def identify(rows: DataFrame, texts: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """``id, language, confidence, accepted`` for every row of ``rows(id, text, host, suffix, declared)``.

    ``texts(text, lang)`` teaches the languages. A row is accepted when one
    language holds at least ``min_confidence`` and the text fits as labelled
    texts of that language do. So texts in an unknown language and junk are
    rejected; ``language`` then names the nearest one. Passages in several known
    languages are no fault. A few words can be too short to tell. Texts without
    letters, null ones too, have no language and are rejected. A null host, suffix or
    declaration says nothing. Without any labelled text no language is known:
    ``language`` is null and texts with letters are accepted. Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    langs, trained = train(texts)
    if not langs:
        has_letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"), has_letters.alias("accepted"))
    model = rows.sparkSession.sparkContext.broadcast(trained)
    usual = F.array(*[F.lit(x) for x in usual_misfits(texts, langs, model)])
    known = stored(text_evidence(rows, model), "evidence")
    known = known.withColumn("own", softmax(F.col("likely")))
    every = range(len(langs))
    sums = [F.coalesce(F.sum(F.get("own", F.lit(i))), F.lit(0.0)) for i in every]

    def counted(by: str) -> DataFrame:
        return known.filter(F.col(by).isNotNull()).groupBy(by).agg(F.array(*sums).alias(f"n_{by}"))

    whole = known.agg(F.array(*sums)).first()[0]
    corpus = F.array(*[F.lit((x + 1) / (sum(whole) + len(langs))) for x in whole])

    def leaning(by: str, on: Column) -> Column:
        """Shares of languages among the other rows of a group, smoothed towards ``on``."""
        own = F.coalesce("own", F.array(*[F.lit(0.0)] * len(langs)))
        others = F.zip_with(f"n_{by}", own, lambda n, x: F.greatest(n - x, F.lit(0.0)))
        total = F.aggregate(others, F.lit(0.0), lambda a, x: a + x) + PRIOR_TEXTS
        return F.coalesce(F.zip_with(others, on, lambda n, p: (n + p * PRIOR_TEXTS) / total), on)

    joined = known
    for by in ("host", "suffix", "declared"):
        joined = joined.join(counted(by), by, "left")
    joined = joined.withColumn("prior", leaning("suffix", corpus)).withColumn("prior", leaning("host", F.col("prior")))
    # A declaration counts by how much more often it goes with a language than chance has it.
    joined = joined.withColumn("stated", F.zip_with(leaning("declared", corpus), corpus, lambda d, c: d / c))
    fused = F.zip_with(F.zip_with("prior", "stated", lambda p, s: F.log(p * s)), "likely", lambda a, b: a + b)
    joined = joined.withColumn("fused", fused).withColumn("share", softmax(F.col("fused")))
    confidence = F.array_max("share")
    names = F.array(*[F.lit(x) for x in langs])
    best = (F.array_position("share", confidence) - 1).cast("int")
    return joined.select(
        "id", F.get(names, best).alias("language"), confidence.alias("confidence"),
        F.coalesce((confidence >= min_confidence) & (F.col("misfit") <= F.get(usual, best)), F.lit(False)).alias("accepted"),
    )


def of_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Documents as rows to identify; their source stands for the host."""
    none = F.lit(None).cast("string")
    return docs.select(key.alias("id"), "text", F.col("source").cast("string").alias("host"), none.alias("suffix"), none.alias("declared"))


def unescaped(text: Column) -> Column:
    """Letters and signs for character references; names such as ``amp`` would count as words."""

    def run(texts: pa.Array) -> pa.Array:
        # One text at a time: a batch of whole pages is large, and lists of it before and after would triple that.
        plain = (html.unescape(x.as_py()) if x.is_valid else None for x in texts)
        return pa.array(plain, pa.string(), size=len(texts))

    return F.arrow_udf(run, "string")(text)


def of_pages(pages: DataFrame, key: Column) -> DataFrame:
    """Web pages as rows to identify: visible text, host, last part of the host name, and declared language."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*+>", " ")
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]{2,3})""", 1)), F.lit(""))
    return pages.select(key.alias("id"), unescaped(text).alias("text"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in no known language; a row without a doc_id is known by its text and source."""
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"], docs["source"]))
    found = identify(of_documents(docs, key), docs.select("text", "lang"))
    rejected = found.filter("not accepted").select("id").distinct()
    return docs.join(rejected, key == rejected["id"], "left_anti").select(docs.columns)

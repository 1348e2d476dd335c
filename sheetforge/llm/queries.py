"""Ready-to-run jobs over a folder of corpus tables.

The folder holds Parquet tables: ``documents``, ``pages``, ``benchmark``,
``labels``, ``embeddings`` and ``conversations``. Every function takes
``(spark, folder)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetforge.llm import archives, byte_pairs, decontaminate, language, mixing, personal_data, phrases, quality, repeats, simhash, topk
from sheetforge.session import checkpoint_dir

SOURCE_WEIGHTS = [5, 2, 1]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and places."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reports each record as it reads back."""
    target = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    records = archives.archive_pages(table(spark, folder, "pages"), target, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a weighted mix of all sources takes each document."""
    plan = mixing.mix_plan(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    return topk.top_k(table(spark, folder, "embeddings"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every web page; ``doc_id`` or ``page_id`` tells which."""
    docs, pages = table(spark, folder, "documents"), table(spark, folder, "pages")
    none = F.lit(None).cast("long")
    key = lambda d, p: F.struct(d.alias("doc_id"), p.alias("page_id"))
    rows = language.of_documents(docs, key(F.col("doc_id").cast("long"), none))
    rows = rows.union(language.of_pages(pages, key(none, F.col("page_id").cast("long"))))
    return language.identify(rows, docs.select("text", "lang")).select("id.doc_id", "id.page_id", "language", "confidence", "accepted")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return repeats.repeat_report(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases per language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document and the text they stand for, as digests.

    ``ranks`` is the vocabulary file, by default the multilingual one in ``TOKENIZER_DIR``.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return byte_pairs.encoding_digests(table(spark, folder, "documents"), f.read())

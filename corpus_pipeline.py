"""From raw documents to a training mix, in stages that can each be rerun.

Documents in no known language go first, then near duplicates but one, then
documents with benchmark passages. Personal data in the rest is replaced, and
the mix takes each document as often as its source's target weight asks. Every
stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetforge.llm.decontaminate import without_contaminated
from sheetforge.llm.language import in_known_language
from sheetforge.llm.mixing import mix
from sheetforge.llm.personal_data import redact
from sheetforge.llm.queries import SOURCE_WEIGHTS
from sheetforge.llm.simhash import keep_first
from sheetforge.session import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_first(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return redact(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark", no_benchmark_passages),
    ("personal-data", no_personal_data),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of the folder; each result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

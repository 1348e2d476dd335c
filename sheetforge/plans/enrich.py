"""Enrichment of the study table with questionnaire answers, and station repair.

Rule ``EP11`` rows of the study take their status from the newest scored
questionnaire; register rows are repaired against the newest master list.
Both pick the snapshot they use with an aggregation over the delivery
manifest, never by listing files on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.sources.deliveries import EXTRACTION, files_of_kind


def newest_file(files: DataFrame, ties_to_larger_id: bool) -> DataFrame:
    """One-row ``file_id`` of the newest of ``files`` (``file_id, modified_at``)."""
    fid = F.col("file_id") if ties_to_larger_id else -F.col("file_id")
    return files.groupBy().agg(F.max_by("file_id", F.struct("modified_at", fid)).alias("file_id")).filter(
        F.col("file_id").isNotNull()
    )


def files_with_sheet(deliveries: DataFrame, sheet_rows: DataFrame, sheet: str) -> DataFrame:
    """``file_id, modified_at`` of extraction workbooks holding a sheet named ``sheet``."""
    ext = files_of_kind(deliveries, EXTRACTION).select("file_id", "modified_at")
    has = sheet_rows.filter(F.col("sheet") == sheet).select("file_id")
    return ext.join(has, "file_id", "left_semi")


def newest_master_file(deliveries: DataFrame, sheet_rows: DataFrame) -> Column:
    """Condition on ``file_id``: the newest extraction holding the master sheet (ties to the smaller id).

    The one id is looked up here, so that a scan can skip what other workbooks hold.
    """
    newest = newest_file(files_with_sheet(deliveries, sheet_rows, P.MASTER_SHEET), ties_to_larger_id=False).first()
    return F.lit(False) if newest is None else F.col("file_id") == newest.file_id


def answers_used(answers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Answers of the newest extraction that has any (ties to the smaller file id)."""
    files = deliveries.join(answers.select("file_id").distinct(), "file_id", "left_semi")
    newest = newest_file(files.select("file_id", "modified_at"), ties_to_larger_id=False)
    return answers.join(newest, "file_id", "left_semi")


def first_answer_per_station(answers: DataFrame) -> DataFrame:
    """``station_code, a_status, a_d02, a_ep11``: the answer with the smallest row per code."""
    best = answers.groupBy("station_code").agg(
        F.min_by(F.struct("status", "d_02", "ep11"), F.col("row_idx")).alias("_a")
    )
    return best.select(
        "station_code",
        F.col("_a.status").alias("a_status"),
        F.col("_a.d_02").alias("a_d02"),
        F.col("_a.ep11").alias("a_ep11"),
    )


def enrich_study(study: DataFrame, answers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Study rows with ``d_02`` and ``ep11``; EP11 rows take the answer's status.

    EP11 rows (upper-cased invariant) match ``cost_center`` to the answer's
    station code as text; with no matching answer their status becomes null.
    When no answer exists at all, every row keeps its status. Country is not
    part of the match. The answer table holds one row per station code.
    """
    used = answers_used(answers, deliveries)
    any_answer = used.limit(1).count() > 0
    target = F.upper(F.col("invariant")) == P.ENRICHED_RULE
    if not any_answer:
        return study.withColumns({"d_02": F.lit(None).cast("int"), "ep11": F.lit(None).cast("int")})
    best = first_answer_per_station(used)
    j = study.join(best, target & (F.col("cost_center") == F.col("station_code")), "left")
    return j.select(
        "file_id",
        "sheet_idx",
        "row_idx",
        "block",
        "country_code",
        "cost_center",
        "invariant",
        F.when(target, F.col("a_status").cast("string")).otherwise(F.col("status")).alias("status"),
        F.when(target, F.col("a_d02")).cast("int").alias("d_02"),
        F.when(target, F.col("a_ep11")).cast("int").alias("ep11"),
    )


def enrichment_stats(enriched: DataFrame, answers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row: answers by question in the extraction used, and EP11 rows scored.

    Both inputs are stacked and counted in one global aggregation.
    """
    a = answers_used(answers, deliveries).select(
        F.lit(True).alias("_ans"), "d_02", "ep11", F.lit(None).cast("string").alias("status")
    )
    e = enriched.filter(F.upper(F.col("invariant")) == P.ENRICHED_RULE).select(
        F.lit(False).alias("_ans"), "d_02", "ep11", "status"
    )
    both = a.unionByName(e)
    ans, row = F.col("_ans"), ~F.col("_ans")
    return both.agg(
        F.count_if(ans).alias("answers"),
        F.count_if(ans & F.col("d_02").isNotNull()).alias("by_d02"),
        F.count_if(ans & F.col("ep11").isNotNull()).alias("by_ep11"),
        F.count_if(row).alias("ep11_rows"),
        F.count_if(row & F.col("status").isNotNull()).alias("scored"),
        F.count_if(row & F.col("d_02").isNotNull()).alias("scored_d02"),
        F.count_if(row & F.col("ep11").isNotNull()).alias("scored_ep11"),
    )

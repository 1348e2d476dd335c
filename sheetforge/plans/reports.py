"""Compliance, coverage and station reports over the extracted tables.

Each function takes the extracted DataFrames and returns a lazy report.
"Newest workbook per sheet name" restricts rows to, for every raw sheet name,
the invariants file with the greatest modification time (ties to the larger
file id) among the files holding that sheet. An affiliate is the folder that
its monthly folders lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.functions.codes import digits_code
from sheetforge.functions.scores import score_status
from sheetforge.functions.text import (
    fold_compact,
    fold_country,
    fold_label,
    normalize_match_text,
    token_sort,
    unicode_trim,
)
from sheetforge.operators.joins import sized_broadcast
from sheetforge.operators.near_duplicates import similar_pairs
from sheetforge.session import materialize
from sheetforge.sources.deliveries import INVARIANTS, file_dates, files_of_kind, newest_per

SHEET_KEY = ["file_id", "sheet_idx"]
ROW_KEY = ["file_id", "sheet_idx", "row_idx"]


def _rate(compliant, scored):
    return F.when(scored > 0, compliant.cast("double") / scored.cast("double"))


def sheet_index(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """``file_id, sheet_idx, sheet`` of every named sheet of the invariants workbooks."""
    files = files_of_kind(deliveries, INVARIANTS).select("file_id")
    s = sheet_rows.filter(F.col("sheet").isNotNull()).select("file_id", "sheet_idx", "sheet")
    return s.join(files, "file_id", "left_semi").distinct()


def newest_sheets(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """``file_id, sheet_idx`` of the newest invariants workbook per raw sheet name."""
    idx = sheet_index(deliveries, sheet_rows)
    files = idx.select("sheet", "file_id").distinct().join(deliveries.select("file_id", "modified_at"), "file_id")
    newest = newest_per(files, ["sheet"]).select("sheet", "file_id")
    return idx.join(newest, ["sheet", "file_id"], "left_semi").select(*SHEET_KEY)


def in_newest(df: DataFrame, deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows of ``df`` on the newest sheets, which are looked up once and go to the rows after a size check."""
    newest = materialize(newest_sheets(deliveries, sheet_rows))
    return df.join(sized_broadcast(newest), SHEET_KEY, "left_semi")


def affiliate_files(deliveries: DataFrame, blocks: DataFrame) -> DataFrame:
    """``affiliate, file_id, modified_at`` of the workbooks with study rows.

    A kept block has a value on some station row, so the small block table
    tells which workbooks have rows without extracting them.
    """
    with_rows = blocks.filter("kept").select("file_id")
    affiliate = F.regexp_replace("path", r"/?[^/]*/[^/]*$", "")
    files = deliveries.select(affiliate.alias("affiliate"), "file_id", "modified_at")
    return files.join(with_rows, "file_id", "left_semi")


def compliance_rate_by_country_rule(scored_newest: DataFrame) -> DataFrame:
    """Per country and rule: stations, scored rows, compliant rows and their share."""
    agg = scored_newest.groupBy("country_code", "invariant").agg(
        F.count_distinct("cost_center").alias("stations"),
        F.count("score").alias("scored"),
        F.count_if(F.col("score") == 100).alias("compliant"),
    )
    return agg.withColumn("rate", _rate(F.col("compliant"), F.col("scored")))


def compliance_monthly(scored: DataFrame, deliveries: DataFrame, noncompliant: bool = False) -> DataFrame:
    """Per batch month and country: scored and compliant rows and the rate."""
    d = file_dates(deliveries).select("file_id", F.trunc("batch_date", "month").alias("month"))
    aggs = [F.count("score").alias("scored"), F.count_if(F.col("score") == 100).alias("compliant")]
    if noncompliant:
        aggs.append(F.count_if(F.col("score") == 0).alias("noncompliant"))
    agg = scored.join(d, "file_id").groupBy("month", "country_code").agg(*aggs)
    return agg.withColumn("rate", _rate(F.col("compliant"), F.col("scored")))


def cost_to_comply_by_year(unpivot_scored_newest: DataFrame) -> DataFrame:
    """Per country and target year: non-compliant blocks, those costed and their total cost."""
    nc = unpivot_scored_newest.filter(F.col("score") == 0)
    return nc.groupBy("country_code", "year").agg(
        F.count("*").alias("blocks"),
        F.count("cost").alias("costed"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
    )


def top_noncompliant_stations(scored_newest: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stations per country with the most non-compliant rules.

    The rank filter on a ``row_number`` window lets Spark limit each
    partition to ``top`` rows before the shuffle (window group limit).
    """
    fails = scored_newest.filter(F.col("score") == 0).groupBy("country_code", "cost_center").agg(
        F.count("*").alias("failures")
    )
    w = Window.partitionBy("country_code").orderBy(F.desc("failures"), F.asc("cost_center"))
    ranked = fails.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("country_code", F.col("rank").cast("int"), "cost_center", "failures")


def segment_compliance(scored_newest: DataFrame, register: DataFrame) -> DataFrame:
    """Compliance by trimmed, lower-cased segmentation and management method."""
    r = register.select(
        *ROW_KEY,
        F.lower(unicode_trim(F.col("segmentation"))).alias("segmentation"),
        F.lower(unicode_trim(F.col("management_method"))).alias("management_method"),
    )
    j = scored_newest.join(r, ROW_KEY)
    agg = j.groupBy("segmentation", "management_method").agg(
        F.count("score").alias("scored"), F.count_if(F.col("score") == 100).alias("compliant")
    )
    return agg.withColumn("rate", _rate(F.col("compliant"), F.col("scored")))


def rule_coverage(blocks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per country and rule: files and sheets reporting it, first and last batch date."""
    kept = blocks.filter("kept").join(file_dates(deliveries).select("file_id", "batch_date"), "file_id")
    return kept.groupBy("country_code", "invariant").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("file_id", "sheet_idx").alias("sheets"),
        F.min("batch_date").alias("first_seen"),
        F.max("batch_date").alias("last_seen"),
    )


def status_changes(study: DataFrame, files: DataFrame) -> DataFrame:
    """Rule statuses that changed for a station between an affiliate's consecutive workbooks.

    ``files`` comes from :func:`affiliate_files`. Stations are followed by
    country, cost center and rule, so a sheet may be renamed between two
    workbooks. The first row per station and rule of each workbook counts; a
    station that the workbook before did not report has no change.
    """
    order = Window.partitionBy("affiliate").orderBy("modified_at", "file_id")
    seq = files.select("affiliate", "file_id", F.row_number().over(order).alias("seq"))
    station = ["affiliate", "country_code", "cost_center", "invariant"]
    first = study.join(seq, "file_id").groupBy(*station, "seq", "file_id").agg(
        F.min_by("status", F.struct("sheet_idx", "row_idx", "block")).alias("status")
    )
    before = F.lag(F.struct("seq", "file_id", "status")).over(Window.partitionBy(*station).orderBy("seq"))
    changed = first.withColumn("_before", before).filter(
        (F.col("_before.seq") == F.col("seq") - 1) & ~F.col("status").eqNullSafe(F.col("_before.status"))
    )
    return changed.select(
        *station,
        F.col("_before.file_id").alias("previous_file_id"),
        "file_id",
        F.col("_before.status").alias("previous_status"),
        "status",
        score_status(F.col("_before.status")).alias("previous_score"),
        score_status(F.col("status")).alias("score"),
    )


def stations_missing_from_master(register_newest: DataFrame, matched: DataFrame) -> DataFrame:
    """Register rows whose code or name finds no master row, with the reason."""
    miss = matched.filter(F.col("master_row_idx").isNull()).select(
        *ROW_KEY,
        F.when(F.col("norm_code") != "", F.lit("code_not_found")).otherwise(F.lit("name_below_threshold")).alias(
            "reason"
        ),
    )
    return register_newest.join(miss, ROW_KEY).select(
        *ROW_KEY, "cost_center", "station_name", "country_code", "reason"
    )


def master_stations_unreported(master: DataFrame, register: DataFrame) -> DataFrame:
    """Master rows whose digits-only code matches no register cost center."""
    m = master.withColumn("_d", digits_code(F.col("station_code"))).filter(F.col("_d") != "")
    reg = register.select(digits_code(F.col("cost_center")).alias("_d")).filter(F.col("_d") != "").distinct()
    return m.join(reg, "_d", "left_anti").select("row_idx", "station_code", "station_name", "country_code")


def unanswered_master_stations(master: DataFrame, answers: DataFrame, both_sheets: DataFrame) -> DataFrame:
    """Master rows of workbooks with both sheets whose code digits no answer of the file carries."""
    m = master.join(both_sheets, "file_id", "left_semi")
    m = m.withColumn("_d", digits_code(F.col("station_code"))).filter(F.col("_d") != "")
    a = answers.select("file_id", digits_code(F.col("station_code")).alias("_d")).distinct()
    return m.join(a, ["file_id", "_d"], "left_anti").select("file_id", "row_idx", "station_code", "country_code")


def answer_conflicts(answers: DataFrame) -> DataFrame:
    """Stations with several answers of different status in one extraction."""
    g = answers.groupBy("file_id", "station_code").agg(
        F.count("*").alias("answers"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.min_by("status", F.col("row_idx")).alias("first_status"),
    )
    return g.filter((F.col("answers") > 1) & (F.size("statuses") > 1))


def inspection_totals(inspections_newest: DataFrame) -> DataFrame:
    """Inspection count per country and sub-zone (first row per key), with per-country totals."""
    k = inspections_newest.filter(F.col("country_code").isNotNull() & F.col("sub_zone").isNotNull())
    first = k.groupBy("country_code", "sub_zone").agg(
        F.min_by("inspection_count", F.col("row_idx")).alias("inspection_count")
    )
    return first.rollup("country_code", "sub_zone").agg(
        F.sum("inspection_count").cast("long").alias("inspection_count"),
        F.grouping_id().alias("_g"),
    ).filter(F.col("_g") < 3).drop("_g")


def affiliate_countries(master: DataFrame) -> DataFrame:
    """Each distinct affiliate text with its country code and master rows."""
    return master.filter(F.col("affiliate").isNotNull()).groupBy("affiliate").agg(
        F.first("country_code").alias("country_code"), F.count("*").alias("rows")
    )


def master_changes(master: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Codes added, removed or renamed between consecutive master lists.

    Lists are numbered by ``(modified_at, file_id)`` over the manifest of
    master files (one row per workbook); each list is joined to its
    predecessor by a full outer equi-join on ``(seq, station_code)``.
    """
    lists = master.select("file_id").distinct().join(deliveries.select("file_id", "modified_at"), "file_id")
    seq = lists.withColumn("seq", F.row_number().over(Window.orderBy("modified_at", "file_id")))
    seq = seq.select("seq", "file_id")
    m = master.filter(F.col("station_code").isNotNull()).join(seq, "file_id")
    first = m.groupBy("seq", "station_code").agg(
        F.min_by(unicode_trim(F.col("station_name")), F.col("row_idx")).alias("name")
    )
    cur = first.select("seq", "station_code", F.lit(True).alias("_new"), F.col("name").alias("new_name"))
    prev = first.select(
        (F.col("seq") + 1).alias("seq"), "station_code", F.lit(True).alias("_old"), F.col("name").alias("old_name")
    )
    j = cur.join(prev, ["seq", "station_code"], "full").join(seq, "seq").filter(F.col("seq") > 1)
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("new_name").eqNullSafe(F.col("old_name")), F.lit("renamed"))
    )
    out = j.select("file_id", "station_code", change.alias("change"), "old_name", "new_name")
    return out.filter(F.col("change").isNotNull())


def fuzzy_duplicate_master_names(master: DataFrame, threshold: int = P.DUPLICATE_NAME_THRESHOLD) -> DataFrame:
    """Pairs of master rows of one country whose names score at least ``threshold``.

    Candidate names are paired by the exact partition filter of
    :func:`similar_pairs` over distinct ``(country, name)`` forms; rows are
    attached only to the form pairs that pass, in both orientations, and
    identical forms pair with themselves at score 100.
    """
    m = master.select(
        "row_idx",
        "station_code",
        "country_code",
        token_sort(normalize_match_text(F.col("station_name"))).alias("_ts"),
    ).filter((F.col("country_code") != "") & (F.col("_ts") != ""))
    m = materialize(m)
    forms = m.select("country_code", "_ts").distinct()
    pairs = similar_pairs(forms, "country_code", "_ts", threshold)
    flipped = pairs.select("country_code", F.col("text_b").alias("text_a"), F.col("text_a").alias("text_b"), "score")
    same = forms.select("country_code", F.col("_ts").alias("text_a"), F.col("_ts").alias("text_b"), F.lit(100.0).alias("score"))
    all_pairs = pairs.unionByName(flipped).unionByName(same)
    a = m.select("country_code", F.col("_ts").alias("text_a"), F.col("row_idx").alias("row_a"), F.col("station_code").alias("_ca"))
    b = m.select("country_code", F.col("_ts").alias("text_b"), F.col("row_idx").alias("row_b"), F.col("station_code").alias("_cb"))
    j = all_pairs.join(a, ["country_code", "text_a"]).join(b, ["country_code", "text_b"])
    codes_differ = F.col("_ca").isNull() | F.col("_cb").isNull() | (F.col("_ca") != F.col("_cb"))
    return j.filter((F.col("row_a") < F.col("row_b")) & codes_differ).select("row_a", "row_b", "country_code", "score")


def sheet_name_forms(sheet_rows: DataFrame) -> DataFrame:
    """The label, compact and country folds of every distinct sheet name."""
    s = sheet_rows.filter(F.col("sheet").isNotNull()).select("sheet").distinct()
    return s.select(
        "sheet",
        fold_label(F.col("sheet")).alias("label"),
        fold_compact(F.col("sheet")).alias("compact"),
        fold_country(F.col("sheet")).alias("country"),
    )


def approx_distinct_stations(codes: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct digit codes per country, with exact row counts."""
    c = codes.filter(F.col("digits_code") != "")
    return c.groupBy("norm_country").agg(
        F.approx_count_distinct("digits_code", rsd).alias("stations"), F.count("*").alias("rows")
    )


def approx_cost_quantiles(unpivot_scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate cost quartiles and 95th percentile per country for non-compliant blocks.

    ``percentile_approx`` keeps a bounded sketch per group, so a country with
    a large share of rows costs no more memory than any other.
    """
    c = unpivot_scored.filter((F.col("score") == 0) & F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = c.groupBy("country_code").agg(F.count("*").alias("n"), q.alias("_q"))
    return g.select(
        "country_code",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )

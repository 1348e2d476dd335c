"""Ready-to-run jobs over a folder of delivery tables.

Every function here takes a SparkSession and the folder holding the delivery
tables as Parquet (``deliveries``, ``sheet_rows``, ``station_updates``,
``station_history``, ``country_names``, ``country_aliases``, ``load_routes``)
and returns a DataFrame. Some start small jobs while they are built: size
checks before a broadcast, and inputs stored once for several uses. They are thin
compositions of the operators and plans of this package, so a data team can
read each job top to bottom.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetforge import presets as P
from sheetforge.functions.codes import alnum_code, digits_code, norm_country, pad_code, station_key
from sheetforge.functions.text import normalize_match_text
from sheetforge.operators import history as H
from sheetforge.operators import matching as M
from sheetforge.operators.lookups import whole_word_alias
from sheetforge.plans import enrich as EN
from sheetforge.plans import extract as X
from sheetforge.plans import identities as ID
from sheetforge.plans import reports as R
from sheetforge.plans import warehouse as W
from sheetforge.sources import deliveries as D
from sheetforge.sources.grid import table_scan as grid_table_scan
from sheetforge.session import materialize
from sheetforge.sources.tables import Tables
from sheetforge.sources.workbooks import decode_workbooks

REGISTER_COLUMNS = [
    "file_id", "sheet_idx", "row_idx", "sheet", "cost_center", "station_name", "city",
    "segmentation", "management_method", "country_code",
]


class Inputs:
    """The delivery tables of one folder and the stage tables derived from them."""

    def __init__(self, spark: SparkSession, base: str):
        self.t = Tables(spark, base)

    @cached_property
    def lookups(self) -> X.Lookups:
        return X.Lookups(self.t.country_names, self.t.country_aliases)

    @cached_property
    def study(self) -> X.Study:
        return X.Study(self.t.deliveries, self.t.sheet_rows, self.lookups)

    @cached_property
    def register(self) -> DataFrame:
        return X.extract_stations(self.t.deliveries, self.t.sheet_rows, self.lookups)

    @cached_property
    def master_all(self) -> DataFrame:
        return X.extract_master(self.t.deliveries, self.t.sheet_rows, self.lookups)

    @cached_property
    def master(self) -> DataFrame:
        """The newest master list, computed once: it is one workbook's rows, read by several joins.

        Only that workbook is extracted, however many were delivered.
        """
        newest = EN.newest_master_file(self.t.deliveries, self.t.sheet_rows)
        return materialize(X.extract_master(self.t.deliveries.filter(newest), self.t.sheet_rows.filter(newest), self.lookups))

    @cached_property
    def answers(self) -> DataFrame:
        return X.extract_answers(self.t.deliveries, self.t.sheet_rows)

    @cached_property
    def inspections(self) -> DataFrame:
        return X.extract_inspections(self.t.deliveries, self.t.sheet_rows, self.lookups)

    @cached_property
    def newest_rows(self) -> DataFrame:
        """Sheet rows of each sheet name's newest workbook, so that reports on those extract nothing else."""
        return R.in_newest(self.t.sheet_rows, self.t.deliveries, self.t.sheet_rows)

    @cached_property
    def newest_study(self) -> X.Study:
        return X.Study(self.t.deliveries, self.newest_rows, self.lookups)

    @cached_property
    def newest_register(self) -> DataFrame:
        return X.extract_stations(self.t.deliveries, self.newest_rows, self.lookups)

    @cached_property
    def affiliate_files(self) -> DataFrame:
        return R.affiliate_files(self.t.deliveries, self.study.blocks)

    @cached_property
    def scored(self) -> DataFrame:
        return self.study.scored()

    @staticmethod
    def unpivot_scored(study: X.Study) -> DataFrame:
        return study.long().select(
            *R.ROW_KEY, "block", "country_code", "cost_center", "status",
            F.col("year_text"), F.col("cost_text"),
        ).withColumns(
            {
                "score": R.score_status(F.col("status")),
                "year": X.whole_number(F.col("year_text")),
                "cost": X.decimal_amount(F.col("cost_text")),
            }
        )

    @cached_property
    def matched(self) -> DataFrame:
        return M.match_register(self.register, self.master)

    @cached_property
    def history(self) -> tuple[DataFrame, DataFrame]:
        return W.load_station_history(self.t.deliveries, self.t.station_updates, self.t.station_history)


# ---------------------------------------------------------------- extraction


def workbook_decode(spark: SparkSession, base: str) -> DataFrame:
    """Sheet rows of every raw workbook; files that cannot be read are reported."""
    return decode_workbooks(Tables(spark, base).deliveries_raw)


def extract_stations(spark: SparkSession, base: str) -> DataFrame:
    """Station register of every country sheet of every invariants workbook."""
    return Inputs(spark, base).register.select(*REGISTER_COLUMNS)


def extract_study(spark: SparkSession, base: str) -> DataFrame:
    """Long compliance table: one row per station and kept rule block. An error if no sheet is usable."""
    i = Inputs(spark, base)
    X.require_country_sheets(i.t.deliveries, i.t.sheet_rows, i.lookups)
    return i.study.study()


def extract_countries(spark: SparkSession, base: str) -> DataFrame:
    """Sheet names of the invariants workbooks that resolve to a country. An error if none does."""
    i = Inputs(spark, base)
    X.require_country_sheets(i.t.deliveries, i.t.sheet_rows, i.lookups, with_rows=False)
    return X.extract_countries(i.t.deliveries, i.t.sheet_rows, i.lookups)


def extract_master(spark: SparkSession, base: str) -> DataFrame:
    """Master station list of every extraction workbook."""
    return Inputs(spark, base).master_all


def extract_answers(spark: SparkSession, base: str) -> DataFrame:
    """Scored questionnaire rows of every extraction workbook."""
    return Inputs(spark, base).answers


def extract_inspections(spark: SparkSession, base: str) -> DataFrame:
    """Inspection counts of every extraction workbook."""
    return Inputs(spark, base).inspections


def header_rows(spark: SparkSession, base: str) -> DataFrame:
    """Detected header row of every invariants sheet."""
    t = Tables(spark, base)
    return X.header_rows(t.deliveries, t.sheet_rows)


def sheet_report(spark: SparkSession, base: str) -> DataFrame:
    """Status and size of every invariants sheet."""
    i = Inputs(spark, base)
    return X.sheet_report(i.t.deliveries, i.t.sheet_rows, i.lookups)


def sheet_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Rule blocks of every country sheet with their ids and keep flags."""
    return Inputs(spark, base).study.sheet_blocks()


def unpivot_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Study rows with every field of their block."""
    return Inputs(spark, base).study.unpivot()


def extraction_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of each extraction sheet."""
    t = Tables(spark, base)
    return X.extraction_stats(t.deliveries, t.sheet_rows)


def sanitize_headers(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse-safe unique column names of the extraction sheet headers."""
    t = Tables(spark, base)
    return X.sanitize_headers(t.deliveries, t.sheet_rows)


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered sheet read as a named table, in long form."""
    return grid_table_scan(Tables(spark, base).sheet_rows)


def score_status(spark: SparkSession, base: str) -> DataFrame:
    """Numeric score of every study status."""
    return Inputs(spark, base).scored.select("file_id", "sheet_idx", "row_idx", "block", "status", "score")


def normalize_sheet_names(spark: SparkSession, base: str) -> DataFrame:
    """The three folded forms of every sheet name."""
    return R.sheet_name_forms(Tables(spark, base).sheet_rows)


def normalize_codes(spark: SparkSession, base: str) -> DataFrame:
    """Comparable station and country codes of every register row."""
    r = Inputs(spark, base).register
    d = digits_code(F.col("cost_center"))
    return r.select(
        "file_id", "sheet_idx", "row_idx",
        d.alias("digits_code"),
        alnum_code(F.col("cost_center")).alias("alnum_code"),
        pad_code(d, 8).alias("padded_code"),
        norm_country(F.col("country_code")).alias("norm_country"),
    )


def station_keys(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse business key of every delivered station row."""
    u = Tables(spark, base).station_updates
    k = station_key(F.col("country_code"), F.col("cost_center"), F.col("station_name"))
    return u.select("file_id", "line", k.alias("station_key")).distinct()


# ---------------------------------------------------------------- manifest


def file_dates(spark: SparkSession, base: str) -> DataFrame:
    """Batch date of every delivered file."""
    return D.file_dates(Tables(spark, base).deliveries)


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries dated well before their arrival, and re-sent copies."""
    return D.late_deliveries(Tables(spark, base).deliveries)


def latest_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Newest delivery of each kind."""
    return D.latest_delivery(Tables(spark, base).deliveries)


def route_files(spark: SparkSession, base: str) -> DataFrame:
    """Target history table and keys of every stage file."""
    t = Tables(spark, base)
    return D.route_files(t.deliveries, t.load_routes)


def delivery_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered file with kind, batch date and sheet and row counts."""
    t = Tables(spark, base)
    return D.delivery_catalog(t.deliveries, t.sheet_rows)


# ---------------------------------------------------------------- enrichment


def enrich_study(spark: SparkSession, base: str) -> DataFrame:
    """Study rows with EP11 statuses from the newest questionnaire."""
    i = Inputs(spark, base)
    return EN.enrich_study(i.study.study(), i.answers, i.t.deliveries)


def enrichment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Answers by question and EP11 rows scored."""
    i = Inputs(spark, base)
    enriched = EN.enrich_study(i.study.study(), i.answers, i.t.deliveries)
    return EN.enrichment_stats(enriched, i.answers, i.t.deliveries)


def answer_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose answers in one extraction disagree."""
    return R.answer_conflicts(Inputs(spark, base).answers)


def unanswered_master_stations(spark: SparkSession, base: str) -> DataFrame:
    """Master stations with no scored answer in the same workbook."""
    i = Inputs(spark, base)
    both = EN.files_with_sheet(i.t.deliveries, i.t.sheet_rows, P.MASTER_SHEET).join(
        EN.files_with_sheet(i.t.deliveries, i.t.sheet_rows, P.QUESTIONS_SHEET), "file_id", "left_semi"
    )
    return R.unanswered_master_stations(i.master_all, i.answers, both.select("file_id"))


def inspection_totals(spark: SparkSession, base: str) -> DataFrame:
    """Inspection counts per country and sub-zone of the newest extraction, with totals."""
    i = Inputs(spark, base)
    files = EN.files_with_sheet(i.t.deliveries, i.t.sheet_rows, P.INSPECTIONS_SHEET)
    newest = EN.newest_file(files, ties_to_larger_id=True)
    return R.inspection_totals(i.inspections.join(newest, "file_id", "left_semi"))


def affiliate_countries(spark: SparkSession, base: str) -> DataFrame:
    """Country code of each distinct affiliate text."""
    return R.affiliate_countries(Inputs(spark, base).master_all)


def master_changes(spark: SparkSession, base: str) -> DataFrame:
    """Stations added, removed or renamed between consecutive master lists."""
    i = Inputs(spark, base)
    return R.master_changes(i.master_all, i.t.deliveries)


# ---------------------------------------------------------------- matching


def match_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Master row of each register station with a usable code."""
    i = Inputs(spark, base)
    m = M.match_by_code(M.with_match_keys(i.register), i.master)
    return m.select("file_id", "sheet_idx", "row_idx", "norm_code", "master_row_idx")


def match_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Best fuzzy master match of each register station without a usable code."""
    i = Inputs(spark, base)
    m = M.match_by_name(M.with_match_keys(i.register), i.master)
    return m.select("file_id", "sheet_idx", "row_idx", "norm_name", "master_row_idx", "score")


def harmonize_stations(spark: SparkSession, base: str) -> DataFrame:
    """Register repaired against the newest master list; same rows as the register."""
    i = Inputs(spark, base)
    rep = M.repair(i.matched, i.master)
    return rep.select(*REGISTER_COLUMNS, "method", "master_row_idx", "score", "action")


def harmonize_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row-level audit of the station repair."""
    i = Inputs(spark, base)
    return M.audit(M.repair(i.matched, i.master))


def harmonize_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, matched and unmatched per register file."""
    return M.summary(Inputs(spark, base).matched)


def master_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalized names of the newest master with their first row."""
    return M.master_candidates(Inputs(spark, base).master)


def station_match_review(spark: SparkSession, base: str) -> DataFrame:
    """Name matches just above the threshold, to be checked before the repair is loaded."""
    i = Inputs(spark, base)
    return ID.station_match_review(M.match_by_name(M.with_match_keys(i.register), i.master), i.master)


def complete_master_list(spark: SparkSession, base: str) -> DataFrame:
    """The newest master list with the stations that only the affiliates report."""
    i = Inputs(spark, base)
    return ID.complete_master_list(i.master, i.matched, i.t.deliveries)


def compliance_datasource(spark: SparkSession, base: str) -> DataFrame:
    """Status, score, year and cost per station and rule in each affiliate's newest workbook."""
    i = Inputs(spark, base)
    newest = materialize(D.newest_per(i.affiliate_files, ["affiliate"]))
    master = materialize(whole_word_alias(i.master, "affiliate", i.t.country_aliases))
    register = i.register.join(newest, "file_id", "left_semi")
    matched = M.match_register(register, master, within=["country_code"], name_fallback=True)
    answers = EN.answers_used(i.answers, i.t.deliveries)
    return ID.compliance_datasource(i.study.of_files(newest).long(), matched, master, answers, i.t.country_names)


def stations_missing_from_master(spark: SparkSession, base: str) -> DataFrame:
    """Register rows of the newest workbooks that match no master row."""
    i = Inputs(spark, base)
    return R.stations_missing_from_master(i.newest_register, M.match_register(i.newest_register, i.master))


def master_stations_unreported(spark: SparkSession, base: str) -> DataFrame:
    """Master stations no invariants workbook reports, by code."""
    i = Inputs(spark, base)
    return R.master_stations_unreported(i.master, i.register)


def fuzzy_duplicate_master_names(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate master names within a country."""
    return R.fuzzy_duplicate_master_names(Inputs(spark, base).master)


def station_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Register rows grouped into stations by shared code or name within a country."""
    from sheetforge.operators.clusters import identity_clusters

    i = Inputs(spark, base)
    keyed = i.register.select(
        "file_id", "sheet_idx", "row_idx",
        norm_country(F.col("country_code")).alias("norm_country"),
        digits_code(F.col("cost_center")).alias("digits_code"),
        normalize_match_text(F.col("station_name")).alias("norm_name"),
    )
    return identity_clusters(keyed)


# ---------------------------------------------------------------- compliance


def compliance_rate_by_country_rule(spark: SparkSession, base: str) -> DataFrame:
    """Compliance rate per country and rule in each affiliate's newest workbook."""
    i = Inputs(spark, base)
    newest = D.newest_per(i.affiliate_files, ["affiliate"])
    return R.compliance_rate_by_country_rule(i.study.of_files(newest).scored())


def compliance_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly compliance rate per country over all deliveries."""
    i = Inputs(spark, base)
    return R.compliance_monthly(i.scored, i.t.deliveries)


def cost_to_comply_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Cost to reach compliance per country and target year."""
    i = Inputs(spark, base)
    return R.cost_to_comply_by_year(i.unpivot_scored(i.newest_study))


def top_noncompliant_stations(spark: SparkSession, base: str) -> DataFrame:
    """The 20 stations per country with the most failed rules."""
    i = Inputs(spark, base)
    return R.top_noncompliant_stations(i.newest_study.scored())


def segment_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Compliance by segmentation and management method."""
    i = Inputs(spark, base)
    return R.segment_compliance(i.newest_study.scored(), i.newest_register)


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which rules each country's sheets report, and how often."""
    i = Inputs(spark, base)
    return R.rule_coverage(i.study.blocks, i.t.deliveries)


def status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rule statuses that changed between an affiliate's consecutive workbooks."""
    i = Inputs(spark, base)
    return R.status_changes(i.study.study(), i.affiliate_files)


def approx_distinct_stations(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct station codes per country."""
    return R.approx_distinct_stations(normalize_codes(spark, base))


def approx_cost_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate cost quantiles per country for non-compliant blocks."""
    i = Inputs(spark, base)
    return R.approx_cost_quantiles(i.unpivot_scored(i.study))


# ---------------------------------------------------------------- history


def load_station_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 station history after every stations delivery."""
    return Inputs(spark, base).history[0]


def load_compliance_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of each station's status per rule over all invariants workbooks."""
    i = Inputs(spark, base)
    return W.load_compliance_history(i.study.study(), i.t.deliveries)[0]


def load_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery rows read, dropped, repeated, opened and closed, with totals."""
    t = Tables(spark, base)
    return W.load_stats(t.deliveries, t.station_updates, t.station_history)


def classify_changes(spark: SparkSession, base: str) -> DataFrame:
    """New, changed or unchanged label of the first delivery's stations."""
    t = Tables(spark, base)
    return W.first_delivery_changes(t.deliveries, t.station_updates, t.station_history)


def current_stations(spark: SparkSession, base: str) -> DataFrame:
    """Open version of every station key."""
    return W.current_stations(Tables(spark, base).station_history)


def history_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Station attributes valid at the end of each month of the span."""
    h = Inputs(spark, base).history[0]
    first, last = P.HISTORY_SPAN
    return H.as_of_month_ends(h, first, last, ["station_name", "city", "segmentation", "management_method"])


def station_churn_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Versions opened and closed per month and country."""
    return H.churn_monthly(Inputs(spark, base).history[0])

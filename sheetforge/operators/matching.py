"""Station identity matching against a master list.

A register row that carries a usable station code is matched by code (an
equi-join on the digits of the code, and on the country when the row has
one). A row without one is matched by name: the master name with the best
token-sort similarity, if it reaches the threshold, ties to the earliest
master row. The matches drive the repair of the register, its row-level audit
and per-file counts.

Only distinct names are scored, and only pairs whose characters allow the best
score (an exact bound). Identical token-sort forms score 100, the maximum, and
are settled by an equi-join before any pair is scored.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetforge import presets as P
from sheetforge.functions.codes import digits_code, norm_country
from sheetforge.functions.similarity import best_matches, near_matches
from sheetforge.functions.text import normalize_match_text, token_sort
from sheetforge.operators.joins import sized_broadcast
from sheetforge.session import materialize

REGISTER_KEY = ["file_id", "sheet_idx", "row_idx"]
QUERY_BLOCK, CANDIDATE_BLOCK = 20_000, 50_000  # names that meet in one group
NEAR_BLOCK = 200_000  # candidates in one group when near names are looked up
# Fewer names than this take less time than another copy of a candidate block costs.
NAMES_WORTH_A_COPY, NEAR_NAMES_WORTH_A_COPY = 100, 4_000


def with_match_keys(register: DataFrame) -> DataFrame:
    """Add ``norm_code`` (digits of the cost center), ``norm_country`` and ``norm_name``."""
    return register.withColumns(
        {
            "norm_code": digits_code(F.col("cost_center")),
            "norm_country": norm_country(F.col("country_code")),
            "norm_name": normalize_match_text(F.col("station_name")),
        }
    )


def master_code_index(master: DataFrame) -> DataFrame:
    """``_ck, norm_code, master_row_idx``: first master row per code and country.

    Each code appears under its upper-cased country (``=CM``) and once more
    under ``*`` for register rows without a country, so one equi-join serves
    both lookups.
    """
    m = master.select(
        digits_code(F.col("station_code")).alias("norm_code"),
        F.upper(F.coalesce(F.col("country_code"), F.lit(""))).alias("_mc"),
        "row_idx",
    ).filter(F.col("norm_code") != "")
    by_country = m.groupBy("norm_code", "_mc").agg(F.min("row_idx").alias("master_row_idx"))
    by_country = by_country.select(F.concat(F.lit("="), "_mc").alias("_ck"), "norm_code", "master_row_idx")
    any_country = m.groupBy("norm_code").agg(F.min("row_idx").alias("master_row_idx"))
    any_country = any_country.select(F.lit("*").alias("_ck"), "norm_code", "master_row_idx")
    return by_country.unionByName(any_country)


def match_by_code(keyed: DataFrame, master: DataFrame) -> DataFrame:
    """Rows of ``keyed`` with a non-empty ``norm_code``, plus ``master_row_idx``.

    The master row is the first with the same code and, when the row has a
    country, the same country; null when none.
    """
    idx = sized_broadcast(master_code_index(master))
    rows = keyed.filter(F.col("norm_code") != "").withColumn(
        "_ck", F.when(F.col("norm_country") == "", F.lit("*")).otherwise(F.concat(F.lit("="), F.col("norm_country")))
    )
    return rows.join(idx, ["_ck", "norm_code"], "left").drop("_ck")


def name_candidates(master: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct token-sort forms of the master names, each with its first row.

    ``_ts, master_row_idx``, and one form per value of the columns
    ``within``; names that normalize to nothing are left out.
    """
    m = master.select(*within, token_sort(normalize_match_text(F.col("station_name"))).alias("_ts"), "row_idx")
    m = m.filter(F.col("_ts") != "")
    return m.groupBy(*within, "_ts").agg(F.min("row_idx").alias("master_row_idx"))


def _best_scored(rest: DataFrame, cands: DataFrame, threshold: float, within: Sequence[str]) -> DataFrame:
    """Best candidates of each ``rest._ts`` at or above ``threshold``, one or more per name.

    Most names are a slip or two away from a candidate, which is then looked
    up. Only the others are held against every candidate.
    """
    near = materialize(_in_blocks(rest, cands, threshold, within, near_matches, NEAR_BLOCK, NEAR_NAMES_WORTH_A_COPY))
    key = [*within, "_ts"]
    far = materialize(rest.join(near.select(*key), key, "left_anti"))
    return near.unionByName(_in_blocks(far, cands, threshold, within, best_matches, CANDIDATE_BLOCK, NAMES_WORTH_A_COPY))


def _in_blocks(
    rest: DataFrame, cands: DataFrame, threshold: float, within: Sequence[str], search, size: int, worth: int
) -> DataFrame:
    """What ``search`` finds for each ``rest._ts`` in every block of ``size`` candidates.

    Both sides are dealt into blocks of bounded size by hash, and every block
    of names meets every block of candidates in a group of its own.
    """
    n = rest.count()
    blocks = cands.count() // size + 1
    # Few blocks of candidates meet smaller blocks of names, of at least `worth`, so that every core has work.
    spread = min(n // worth, 3 * rest.sparkSession.sparkContext.defaultParallelism // blocks)
    parts = max(n // QUERY_BLOCK, spread) + 1
    key = [*within, "_part", "_block"]

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("_ts"), F.lit(n)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def best(names: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = names[[*within, "_ts"]]
        if names.empty or candidates.empty:
            return out.head(0).assign(master_row_idx=0, score=0.0)
        scores, rows = search(
            names["_ts"].to_numpy(dtype=object), candidates["_ts"].to_numpy(dtype=object),
            candidates["master_row_idx"].to_numpy(), threshold,
        )
        return out.assign(master_row_idx=rows, score=scores)[scores >= 0]

    q = dealt(rest, "_part", parts, "_block", blocks).groupBy(*key)
    c = dealt(cands, "_block", blocks, "_part", parts).groupBy(*key)
    fields = [cands.schema[k] for k in [*within, "_ts", "master_row_idx"]]
    return q.cogroup(c).applyInPandas(best, T.StructType([*fields, T.StructField("score", T.DoubleType())]))


def best_name_match(
    names: DataFrame,
    master: DataFrame,
    threshold: float = P.MATCH_THRESHOLD,
    within: Sequence[str] = (),
) -> DataFrame:
    """``_ts, master_row_idx, score`` for each distinct token-sort form in ``names._ts``.

    Identical forms score 100, the maximum, and are found by an equi-join. The
    other names are held against every candidate, but compared only with those
    that can still be the best. With ``within``, only rows that agree in these
    columns are matched.

    The best candidate per query has the highest score, ties to the smaller
    master row. Forms with no candidate at or above the threshold are absent.
    """
    key = [*within, "_ts"]
    cands = materialize(name_candidates(master, within))
    # Blank names go last: a filter before `distinct` would compute each name's form once more.
    q = materialize(names.select(*key).distinct()).filter(F.col("_ts").isNotNull() & (F.col("_ts") != ""))
    exact = q.join(cands.select(*key, "master_row_idx"), key).withColumn("score", F.lit(100.0))
    rest = q.join(cands.select(*key), key, "left_anti")
    best = _best_scored(rest, cands, threshold, within).groupBy(*key).agg(
        F.max_by(F.struct("master_row_idx", "score"), F.struct("score", -F.col("master_row_idx"))).alias("_b")
    )
    return exact.unionByName(best.select(*key, "_b.master_row_idx", "_b.score"))


def match_by_name(
    keyed: DataFrame, master: DataFrame, threshold: float = P.MATCH_THRESHOLD, within: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``keyed`` with an empty ``norm_code``, plus ``master_row_idx`` and ``score``."""
    return _named(materialize(keyed.filter(F.col("norm_code") == "")), master, threshold, within)


def _named(rows: DataFrame, master: DataFrame, threshold: float, within: Sequence[str]) -> DataFrame:
    rows = rows.withColumn("_ts", token_sort(F.col("norm_name")))
    best = best_name_match(rows, master, threshold, within)
    return rows.join(best, [*within, "_ts"], "left").drop("_ts")


def match_register(
    register: DataFrame,
    master: DataFrame,
    threshold: float = P.MATCH_THRESHOLD,
    within: Sequence[str] = (),
    name_fallback: bool = False,
) -> DataFrame:
    """Every register row with its match: ``method`` (code, fuzzy), ``master_row_idx``, ``score``.

    Rows with a usable code are matched by code and the others by name; with
    ``name_fallback`` so are rows whose code the master lacks. ``within`` names
    columns, such as the country, in which a match by name must agree. The
    branches are disjoint filters of one keyed register and are stacked again,
    so no row is added or lost.
    """
    keyed = materialize(with_match_keys(register))
    by_code = match_by_code(keyed, master)
    nameless = keyed.filter(F.col("norm_code") == "")
    if name_fallback:
        missed = by_code.filter(F.col("master_row_idx").isNull())
        nameless = nameless.unionByName(missed.drop("master_row_idx"))
        by_code = by_code.filter(F.col("master_row_idx").isNotNull())
    by_code = by_code.withColumn("method", F.lit("code")).withColumn("score", F.lit(None).cast("double"))
    by_name = _named(nameless, master, threshold, within).withColumn("method", F.lit("fuzzy"))
    return by_code.unionByName(by_name)


def _differs(a, b):
    return ~a.eqNullSafe(b)


def repair(matched: DataFrame, master: DataFrame, names: bool = True) -> DataFrame:
    """Apply master values to matched rows, which carry their match keys; unmatched rows pass through.

    On a match the name is replaced when its normalized form differs, and the
    code and country when they differ as raw text. A blank master value
    replaces a filled one (it is written as null). Tables without station names
    set ``names`` to False, which leaves that column as it is. Adds ``action``:
    ``update``, ``match_no_change`` or ``no_match``, and the original values.
    """
    m = sized_broadcast(
        master.select(
            F.col("row_idx").alias("master_row_idx"),
            F.col("station_code").alias("_m_code"),
            F.col("station_name").alias("_m_name"),
            normalize_match_text(F.col("station_name")).alias("_m_norm"),
            F.col("country_code").alias("_m_country"),
        )
    )
    j = matched.join(m, "master_row_idx", "left")
    hit = F.col("master_row_idx").isNotNull()
    name_changes = hit & (F.col("norm_name") != F.col("_m_norm"))
    name_changes = F.lit(names) & (name_changes | (hit & F.col("station_name").isNull()))
    code_changes = hit & _differs(F.col("cost_center"), F.col("_m_code"))
    country_changes = hit & _differs(F.col("country_code"), F.col("_m_country"))
    out = j.withColumns(
        {
            "orig_cost_center": F.col("cost_center"),
            "orig_station_name": F.col("station_name"),
            "orig_country_code": F.col("country_code"),
            "cost_center": F.when(code_changes, F.col("_m_code")).otherwise(F.col("cost_center")),
            "station_name": F.when(name_changes, F.col("_m_name")).otherwise(F.col("station_name")),
            "country_code": F.when(country_changes, F.nullif(F.col("_m_country"), F.lit(""))).otherwise(
                F.col("country_code")
            ),
            "action": F.when(~hit, F.lit("no_match"))
            .when(name_changes | code_changes | country_changes, F.lit("update"))
            .otherwise(F.lit("match_no_change")),
        }
    )
    return out.drop("_m_code", "_m_name", "_m_norm", "_m_country")


def audit(repaired: DataFrame) -> DataFrame:
    """One audit record per register row: action, method, before and after values."""
    fields = ["station_name", "cost_center", "country_code"]
    return repaired.select(
        *REGISTER_KEY,
        "action",
        F.when(F.col("master_row_idx").isNotNull(), F.col("method")).alias("method"),
        "master_row_idx",
        "score",
        F.struct(*[F.col(f"orig_{f}").alias(f) for f in fields]).alias("original"),
        F.struct(*[F.col(f) for f in fields]).alias("new"),
        "norm_code",
        "norm_name",
    )


def summary(matched: DataFrame) -> DataFrame:
    """Per file: rows, rows matched to the master and rows left unmatched."""
    return matched.groupBy("file_id").agg(
        F.count("*").alias("total"),
        F.count("master_row_idx").alias("matched"),
    ).withColumn("unmatched", F.col("total") - F.col("matched"))


def master_candidates(master: DataFrame) -> DataFrame:
    """Distinct normalized master names, each with its first row and the rows sharing it."""
    m = master.withColumn("norm_name", normalize_match_text(F.col("station_name"))).filter(F.col("norm_name") != "")
    return m.groupBy("norm_name").agg(
        F.min_by(F.struct("row_idx", "station_code", "station_name"), F.col("row_idx")).alias("_f"),
        F.count("*").alias("rows"),
    ).select(
        "norm_name",
        F.col("_f.row_idx").alias("first_row_idx"),
        F.col("_f.station_code").alias("station_code"),
        F.col("_f.station_name").alias("station_name"),
        "rows",
    )

"""Country lookups: sheet names and affiliate texts to country codes.

The country and alias tables are fixed, small lookups. They are reduced to
one row per folded spelling and broadcast after a size check, so resolving a
column never shuffles the data it is applied to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.functions.text import fold_country, fold_label
from sheetforge.operators.joins import sized_broadcast

# Tier of each country_names column; aliases come after all of them.
_NAME_TIERS = ("name", "official_name", "common_name", "alpha_2", "alpha_3")
_ALIAS_TIER = len(_NAME_TIERS)


def country_spellings(country_names: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """``folded, code``: one code per folded spelling.

    Names, official and common names and the alpha-2 and alpha-3 codes of the
    country table win over aliases; among aliases the lowest priority wins.
    """
    names = F.array(*[
        F.struct(F.col(c).alias("spelling"), F.col("alpha_2").alias("code"), F.lit(tier).alias("tier"), F.lit(0).alias("priority"))
        for tier, c in enumerate(_NAME_TIERS)
    ])
    aliases = country_aliases.select(
        F.col("alias").alias("spelling"), "code", F.lit(_ALIAS_TIER).alias("tier"), "priority"
    )
    spelled = country_names.select(F.inline(names)).unionByName(aliases)
    # Folded after the columns are stacked: the plan would otherwise hold the long expression for each of them.
    best = spelled.groupBy(fold_country(F.col("spelling")).alias("folded")).agg(
        F.min_by("code", F.struct("tier", "priority", "code")).alias("code")
    )
    return best.filter(F.col("folded").isNotNull() & (F.col("folded") != ""))


def resolve_country(df: DataFrame, name_col: str, spellings: DataFrame, out: str = "country_code") -> DataFrame:
    """Add ``out``: the code of ``name_col`` folded, or null when it resolves to nothing.

    ``spellings`` comes from :func:`country_spellings`, size-checked by the caller.
    """
    lk = spellings.withColumnRenamed("code", out)
    return (
        df.withColumn("_folded", fold_country(F.col(name_col)))
        .join(lk, F.col("_folded") == F.col("folded"), "left")
        .drop("_folded", "folded")
    )


def folded_aliases(country_aliases: DataFrame) -> DataFrame:
    """``_alias, code, priority``: aliases folded like affiliate texts, blanks left out."""
    return country_aliases.select(
        fold_label(F.col("alias"), backslash=False).alias("_alias"), "code", "priority"
    ).filter(F.col("_alias") != "")


def whole_word_alias(texts: DataFrame, text_col: str, country_aliases: DataFrame, out: str = "country_code") -> DataFrame:
    """Set ``out``: code of the longest alias that stands as whole words in the text, else ``''``.

    Both are folded like country names; ties go to the lowest priority. Unlike
    :func:`alias_contained`, ``niger`` is not found in ``nigeria``.
    """
    aliases = sized_broadcast(country_aliases.select(fold_country(F.col("alias")).alias("_alias"), "code", "priority").filter("_alias <> ''"))
    distinct = texts.select(F.col(text_col).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
    whole = F.concat(F.lit(r"(?U)(?<!\w)\Q"), F.col("_alias"), F.lit(r"\E(?!\w)"))
    hits = distinct.withColumn("_ftext", fold_country(F.col("_text"))).join(aliases, F.regexp_like(F.col("_ftext"), whole))
    best = hits.groupBy("_text").agg(F.min_by("code", F.struct(-F.length("_alias"), "priority", "code")).alias("_code"))
    joined = texts.join(best, F.col(text_col) == F.col("_text"), "left")
    return joined.withColumn(out, F.coalesce("_code", F.lit(""))).drop("_text", "_code")


def alias_contained(texts: DataFrame, text_col: str, aliases: DataFrame, out: str = "country_code") -> DataFrame:
    """Add ``out``: code of the lowest-priority alias contained in the folded text, else ``''``.

    Substrings count (``nigeria`` contains ``niger``), so declaration order
    decides. Works on the distinct texts only and joins the answer back; the
    theta join is against the fixed alias table from :func:`folded_aliases`,
    broadcast after a size check by the caller.
    """
    distinct = texts.select(F.col(text_col).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
    folded = distinct.withColumn("_ftext", fold_label(F.col("_text"), backslash=False))
    hits = folded.join(aliases, F.col("_ftext").contains(F.col("_alias")), "left")
    best = hits.groupBy("_text").agg(
        F.coalesce(F.min_by("code", F.struct("priority", "code")), F.lit("")).alias(out)
    )
    joined = texts.join(best, F.col(text_col).eqNullSafe(F.col("_text")), "left").drop("_text")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit("")))

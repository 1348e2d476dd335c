"""Mixing document sources to target weights.

Sizes are summed per source and each source gets a share of the total by its
weight. A document may be repeated, but only up to a limit, so a source that
would need more copies stops at that limit and the rest goes to the others.
The rate of a source is its target over its size: each document is taken
floor(rate) times, plus once more with a probability equal to the fraction,
drawn from a hash of its id, so that reruns agree. A few long documents could
take a small source far from its target, so several draws are summed up for
every source, and the one that comes nearest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sheetforge.session import stored

DRAWS = 48  # draws to choose from
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``source, weight``: the weights in turn over the sources by code point, null last.

    ``sources`` holds one row per source, so the numbering window sees only those.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(values, turn % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``.

    Targets share the sum of all sizes by weight. A target stops at
    ``max_repeats`` times its source's size; the excess is shared anew by
    weight until no target is above its limit. Sources with a null or missing
    weight get nothing.
    """
    w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight"))
    t = sizes.join(w, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"),
    )
    t = stored(t, "weights")
    total = t.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * per_weight >= F.col("limit")
        n, taken, open_weight = t.agg(
            F.count_if(above), F.sum(F.when(above, F.col("limit"))), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == full or not open_weight:
            break
        full, per_weight = n, (total - (taken or 0.0)) / open_weight
    target = F.when(above, F.col("limit")).otherwise(F.col("weight") * per_weight)
    return t.select("source", "source_size", target.alias("target"))


def drawn(doc_id: str, rate: Column, seed: Column) -> Column:
    """Whether a draw hashed from the document's id falls below the fraction of the rate."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col(doc_id)), 11) / F.lit(float(1 << 53))
    return draw < rate - F.floor(rate)


def copies(doc_id: str, rate: Column, seed: Column) -> Column:
    """How often a document is taken: floor(rate), and once more by its draw."""
    return (F.floor(rate) + F.when(drawn(doc_id, rate, seed), 1).otherwise(0)).cast("long")


def source_rates(sized: DataFrame, weights: list[float], max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """``_s, source_size, target, _rate, _seed``: one row per source ``_s`` of ``sized(doc_id, source, size)``."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, cycled_weights(sizes, weights), max_repeats)
    rate = F.least(F.lit(float(max_repeats)), F.try_divide("target", "source_size"))
    rates = stored(targets.select(
        F.col("source").alias("_s"), "source_size", "target", F.when(F.col("source_size") > 0, rate).otherwise(0.0).alias("_rate")
    ), "rates")
    rows = sized.join(rates, F.col("source").eqNullSafe(F.col("_s")))
    once_more = lambda k: F.sum(F.when(drawn("doc_id", F.col("_rate"), F.lit(seed + k)), F.col("size")).otherwise(0))
    sums = rows.groupBy("source").agg(F.array(*map(once_more, range(DRAWS))).alias("sums"))
    wanted = F.col("target") - F.floor("_rate") * F.col("source_size")
    nearest = F.array_min(F.transform("sums", lambda s, k: F.struct(F.abs(s - wanted).alias("off"), k.alias("k"))))["k"]
    return rates.join(sums, F.col("source").eqNullSafe(F.col("_s"))).select(rates.columns + [(nearest + seed).alias("_seed")])


def mix_plan(docs: DataFrame, weights: list[float], max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` counts words, 0 for a null text; ``taken`` is size times copies.
    A null source is a source of its own. Repeated rows are taken alike. Rows
    with a null doc_id share one draw. A source without words has target 0 and
    is left out of the mix. Other columns are ignored; an empty table gives an
    empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    rates = source_rates(sized, weights, max_repeats, seed)
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("copies", copies("doc_id", F.col("_rate"), F.col("_seed")))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix(docs: DataFrame, weights: list[float], max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as the mix takes it, and ``copy`` numbering its copies from 1.

    A column of ``docs`` that is itself named ``copy`` gives way to the new one.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    rates = source_rates(sized, weights, max_repeats, seed)
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    taken = rows.join(rates, F.col("source").eqNullSafe(F.col("_s"))).withColumn("_n", copies("doc_id", F.col("_rate"), F.col("_seed")))
    numbered = taken.filter("_n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return numbered.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copy"], "copy")

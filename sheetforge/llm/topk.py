"""Exact search for the k highest inner products.

Every vector is scored against every query, but scores never travel. Each task
counts them in a histogram over the range where the kth best score must lie;
the summed histograms narrow that range to one bin, which the next pass divides
again, until the kth value is known exactly. A last pass returns the vectors
that reach it, ties to the smaller id.

Queries go to the tasks in blocks of bounded size, so their number may grow
with the table. A task keeps one block's counts and at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sheetforge.session import stored

BINS = 1024
ROWS = 1024  # scored at a time
EXACT = 2.0**53


def quantised(column: pa.Array, scale: int) -> np.ndarray:
    """Matrix of floor(scale * x), as doubles; short vectors are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, cut to the range of a long."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    if n * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return a @ b.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -(2**63) + 1, 2**63 - 1)


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vector ids and their scores (a row per vector), minus infinity for a query's own vector."""
    for b in batches:
        for at in range(0, b.num_rows, ROWS):
            part = b.slice(at, ROWS)
            own = part.column(0).to_numpy(zero_copy_only=False)
            score = inner(quantised(part.column(1), scale), queries)
            score[own[:, None] == ids] = -np.inf
            yield own, score


def top_k(vectors: DataFrame, k: int = 10, query_every: int = 100, scale: int = 1024, block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each query.

    Queries are the rows of ``vectors(vec_id, embedding)`` whose vec_id is
    divisible by ``query_every``; candidates are all rows with another vec_id.
    The score is the inner product of floor(``scale`` * x). Ranks start at 1;
    ties go to the smaller vec_id. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows with a null vec_id. Vectors
    of unequal length are compared as if filled with zeros. Of rows that repeat
    a query's vec_id one is the query; repeated candidates each take a rank.
    Fewer than ``k`` candidates are all returned. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    queries = stored(rows.filter(F.col("vec_id") % query_every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    n_blocks = max(1, -(-queries.count() // block))
    found = None
    for n in range(n_blocks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == n).orderBy("vec_id").toArrow().combine_chunks()
        if part.num_rows:
            best = _search(rows, part["vec_id"].to_numpy(), quantised(part["embedding"].chunk(0), scale), k, scale)
            found = best if found is None else found.union(best)
    if found is None:
        return queries.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0L as score").limit(0)
    return found


def _search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, scale: int) -> DataFrame:
    sc = rows.sparkSession.sparkContext
    block = sc.broadcast((ids, queries))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per query: the best score of a task, its kth best if it has one, and its lowest."""
        ids, queries = block.value
        top, low = np.full((0, len(ids)), -np.inf), np.full(len(ids), np.inf)
        for _, score in _scores(batches, ids, queries, scale):
            low = np.minimum(low, np.where(score == -np.inf, np.inf, score).min(axis=0))
            top = np.sort(np.concatenate([top, score]), axis=0)[-k:]
        if len(top):
            kth = top[0] if len(top) == k else np.full(len(ids), -np.inf)
            yield _table(q=np.arange(len(ids)), best=top[-1].astype(float), kth=kth.astype(float), low=low.astype(float))

    def counts(lo: np.ndarray, width: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries = block.value
            total = np.zeros(len(ids) * BINS, dtype=np.int64)
            for _, score in _scores(batches, ids, queries, scale):
                row, q = np.nonzero(score >= lo)
                bins = np.minimum((score[row, q] - lo[q]) // width[q], BINS - 1).astype(np.int64)
                at, n = np.unique(q * BINS + bins, return_counts=True)
                total[at] += n
            at = np.flatnonzero(total)
            yield _table(q=at // BINS, bin=at % BINS, n=total[at])

        return run

    def reaching(least: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries = block.value
            kept = np.empty((3, 0), dtype=np.int64)
            for own, score in _scores(batches, ids, queries, scale):
                row, q = np.nonzero((score >= least) & (score > -np.inf))
                kept = np.concatenate([kept, np.stack([q, own[row], score[row, q].astype(np.int64)])], axis=1)
                kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
                first = np.searchsorted(kept[0], kept[0])
                kept = kept[:, np.arange(kept.shape[1]) - first < k]
            yield _table(query_id=ids[kept[0]], vec_id=kept[1], score=kept[2])

        return run

    spans = rows.mapInArrow(ranges, "q long, best double, kth double, low double").groupBy("q").agg(
        F.max("best").alias("best"), F.max("kth").alias("kth"), F.min("low").alias("low")
    ).orderBy("q").toPandas()
    if spans.empty:
        return rows.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0L as score").limit(0)
    # The kth best of all is at least the kth best of any task.
    lo = np.where(np.isfinite(spans.kth), spans.kth, np.where(np.isfinite(spans.low), spans.low, 0.0))
    hi = np.where(np.isfinite(spans.best), spans.best, lo)
    # Scores too large for exact doubles are not narrowed further; a bound just below is enough.
    huge = np.maximum(np.abs(lo), np.abs(hi)) >= EXACT
    lo = np.where(huge, np.nextafter(lo, -np.inf), lo)
    hi = np.where(huge, lo, hi)
    while (hi > lo).any():
        width = np.maximum(np.ceil((hi - lo + 1) / BINS), 1)
        above = F.sum("n").over(W.partitionBy("q").orderBy(F.desc("bin")))
        bins = rows.mapInArrow(counts(lo, width), "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        bins = bins.withColumn("upto", above)
        # The last bin also holds all scores above the range, so ranks count from the top each time.
        kth = bins.filter(F.col("upto") >= k).groupBy("q").agg(F.max("bin").alias("bin")).toPandas()
        reached = np.zeros(len(ids), dtype=np.int64)
        reached[kth.q] = kth.bin
        last = reached == BINS - 1
        hi = np.where(last, hi, np.minimum(hi, lo + (reached + 1) * width - 1))
        lo = lo + reached * width
    hits = rows.mapInArrow(reaching(lo), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

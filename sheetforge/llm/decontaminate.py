"""Finding benchmark passages in training documents, with words substituted or not.

Spaced seeds find the candidates: a fixed mask reads some words of a short
span and ignores the others, so a substituted word does not hide a passage
unless every seed reads it. The three masks below are complete for their
window: whatever two words of 13 change, one mask still fits somewhere. Items
too short for that window have masks of their own, complete for one changed
word of 8. Seeds of documents are joined with those of the benchmark by hash, and around every
hit the aligned words are compared.

Documents stay where they are. The benchmark comes to them in blocks of
bounded size, so it may grow without limit and no document is shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.session import stored

WINDOW, SUBSTITUTIONS = 13, 2
# Word positions that each seed reads.
MASKS = [(0, 1, 2, 4, 5, 6, 7), (0, 1, 3, 6, 8, 9, 10), (0, 1, 3, 4, 5, 8, 9)]
# The same for items shorter than the window.
SHORT_WINDOW, SHORT_SUBSTITUTIONS = 8, 1
SHORT_MASKS = [(1, 2, 4, 5, 7), (0, 2, 3, 5, 6), (0, 1, 3, 4, 6, 7)]
BLANKED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(BLANKED).split()


def search_for(n_words: int) -> tuple[list[tuple[int, ...]], int]:
    """Masks for an item of ``n_words``, and how many words of a passage may differ."""
    if n_words >= WINDOW:
        return MASKS, SUBSTITUTIONS
    if n_words >= SHORT_WINDOW:
        return SHORT_MASKS, SHORT_SUBSTITUTIONS
    return [tuple(range(n_words))], 0


def seeds(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of one mask; words numbered 0 match nothing."""
    n = len(ids) - mask[-1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known = np.logical_and.reduce([ids[o:o + n] > 0 for o in mask])
    at = np.flatnonzero(known)
    h = np.full(len(at), len(mask), dtype=np.uint64)
    for o in mask:
        h = (h ^ ids[at + o].astype(np.uint64)) * ODD
        h ^= h >> np.uint64(29)
    return at, h


class Block:
    """Words and seeds of some benchmark items, as a task looks them up."""

    def __init__(self, items: list[tuple[int, str]], min_words: int):
        self.number: dict[bytes, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        found = defaultdict(list)
        for item_id, text in items:
            ids = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words(text)], dtype=np.int64)
            if len(ids) < max(min_words, 1):
                continue
            for mask in search_for(len(ids))[0]:
                for at, h in zip(*seeds(ids, mask)):
                    found[mask].append((h, len(self.items), at))
            self.items.append((item_id, ids))
        self.seeds = {}
        for mask, rows in found.items():
            rows.sort(key=lambda r: r[0])
            self.seeds[mask] = (np.array([r[0] for r in rows], np.uint64), np.array([r[1:] for r in rows], np.int64))

    def overlaps(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """``item_id, first word, words, equal words`` of the longest overlap with each item."""
        ids = np.array([self.number.get(w, 0) for w in words(text)], dtype=np.int64)
        lined = set()
        for mask, (keys, where) in self.seeds.items():
            at, h = seeds(ids, mask)
            lo, hi = np.searchsorted(keys, h), np.searchsorted(keys, h, side="right")
            for i in np.flatnonzero(hi > lo):
                lined.update((int(n), int(at[i] - start)) for n, start in where[lo[i]:hi[i]])
        best: dict[int, tuple[int, int, int]] = {}
        for n, shift in lined:
            item = self.items[n][1]
            a, b = max(shift, 0), min(shift + len(item), len(ids))
            equal = np.r_[0, np.cumsum(ids[a:b] == item[a - shift:b - shift])]
            size = min(WINDOW, len(item))
            allowed = search_for(len(item))[1]
            good = np.flatnonzero(equal[size:] - equal[:-size] >= size - allowed) if b - a >= size else []
            if len(good):
                lo, hi = int(good[0]), int(good[-1]) + size
                best[n] = max(best.get(n, (0, 0, 0)), (int(equal[hi] - equal[lo]), -(a + lo), hi - lo))
        for n, (same, start, length) in best.items():
            yield self.items[n][0], -start, length, same


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 1, block_chars: int = 16_000_000) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, n_equal``: documents that hold a passage of a benchmark item.

    A passage counts when 13 aligned words agree in at least 11. Items of 8 to
    12 words must occur whole, with one word changed at most, and shorter ones
    word for word. Very short items occur by chance too; ``min_words`` leaves
    them out where that matters more than a leak. There is one row per document
    row and item, for the overlap with most equal words, the first of equals. Items with
    equal texts are reported under the smallest item_id; null texts match
    nothing, null ids are returned as they are. Repeated document rows are
    reported each. Empty tables give an empty result, other columns are
    ignored. ``block_chars`` bounds the benchmark text that a task holds.
    """
    items = benchmark.filter("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    items = stored(items, "benchmark")
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for n in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == n)
        part = rows.mapInArrow(
            _finder(docs.sparkSession.sparkContext.broadcast(
                Block([(r.item_id, r.text) for r in block.orderBy("item_id", "text").toLocalIterator()], min_words)
            )),
            "doc_id long, item_id long, first_word int, n_words int, n_equal int",
        )
        found = part if found is None else found.union(part)
    return found


def _finder(block):
    names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b.column(0).to_pylist(), b.column(1)
            rows = [(i, *hit) for i, t in zip(ids, texts) for hit in block.value.overlaps(t.as_py())]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; a row without a doc_id is judged by its text."""
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    hits = stored(contaminated(docs.select(key.alias("doc_id"), "text"), benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(hits, key == hits["doc_id"], "left_anti").select(docs.columns)

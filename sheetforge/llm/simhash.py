"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per position of a 64-bit hash: the majority over
the hashes of all word shingles. Documents link when their fingerprints differ
in few bits, and linked documents form groups.

Links are found by meeting in the middle. Two fingerprints that differ in an
even number of bits share a variant that lies half the way from both, so every
fingerprint emits all variants within half the radius, and equal variants meet
in a shuffle. For an odd radius one third of the bits is dropped first, each
third in turn: at least one differing bit lies in some third, which leaves an
even distance in the others. Colliding pairs are verified on all 64 bits.

Only distinct fingerprints emit variants, so exact copies cost nothing here,
and a bucket reports a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.operators.components import connected_components
from sheetforge.session import stored

SEED = 42
SPREAD = 20_000  # fingerprints whose variants one task emits
# Bits set in each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = [fingerprint(t.as_py(), width) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def variant_masks(max_distance: int) -> list[tuple[int, int, np.ndarray]]:
    """Per part of the bits that is dropped: bits kept, a tag for the part, and the flips to apply."""
    parts = [range(0)] if max_distance % 2 == 0 else [range(0, 21), range(21, 42), range(42, 64)]
    out = []
    for n, dropped in enumerate(parts):
        kept = [i for i in range(64) if i not in dropped]
        flips = [sum(1 << i for i in c) for r in range(max_distance // 2 + 1) for c in combinations(kept, r)]
        tag = n << dropped.start if dropped else 0
        out.append((sum(1 << i for i in kept), tag, np.array(flips, dtype=np.uint64)))
    return out


def _spanning(marks: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among the fingerprints of one bucket."""
    left = marks
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= max_distance
            for y in left[near]:
                yield int(x), int(y)
                reached.append(y)
            left = left[~near]


def _verified(keys: np.ndarray, marks: np.ndarray, max_distance: int) -> np.ndarray:
    """Links within runs of equal keys, as rows of two fingerprints."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    two = starts[sizes == 2]
    two = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= max_distance]
    pairs = [np.stack([marks[two], marks[two + 1]], axis=1)]
    for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        if found := list(_spanning(marks[s:s + n], max_distance)):
            pairs.append(np.array(found, dtype=np.uint64))
    return np.unique(np.concatenate(pairs), axis=0)


def fingerprint_links(marks: DataFrame, max_distance: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints that connect all that lie within ``max_distance`` bits.

    Every group that links of at most ``max_distance`` bits connect is
    connected by the rows returned, though not every link is among them.
    """
    masks = variant_masks(max_distance)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(x, len(x) // 2000 + 1):
                for kept, tag, flips in masks:
                    keys = ((part & np.uint64(kept))[:, None] ^ flips) | np.uint64(tag)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(part, len(flips)).view(np.int64))],
                        ["variant", "fingerprint"],
                    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = marks = np.empty(0, dtype=np.int64)
        for b in batches:
            keys = np.concatenate([keys, b.column(0).to_numpy(zero_copy_only=False)])
            marks = np.concatenate([marks, b.column(1).to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            yield links(keys[:whole], marks[:whole])
            keys, marks = keys[whole:], marks[whole:]
        yield links(keys, marks)

    def links(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        found = _verified(keys, marks.view(np.uint64), max_distance).view(np.int64) if len(keys) else np.empty((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    # A fingerprint is small but its variants are not, so the rows are spread by number.
    distinct = marks.select("fingerprint").filter("fingerprint is not null").distinct()
    variants = distinct.repartition(marks.count() // SPREAD + 1).mapInArrow(emit, "variant long, fingerprint long")
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the
    smallest doc_id that links can reach, the row's own included. Texts
    without words (null ones too) share fingerprint zero and so link with each
    other. Repeated rows stay and share a group. A null doc_id names no group:
    its row gets the smallest other id of the group, or null. Other columns
    are ignored; an empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, width), "fingerprints")
    groups = connected_components(fingerprint_links(marks, max_distance))
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    first = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    first = first.withColumn("component", F.coalesce("component", "fingerprint"))
    names = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(names, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest doc_id.

    Rows without a doc_id stay, as nothing tells them apart, and so do rows
    that repeat the kept doc_id: they are the same document.
    """
    found = near_duplicates(docs, width, max_distance)
    extra = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)

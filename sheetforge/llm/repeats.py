"""Removing long strings that occur more than once in a corpus.

A Burrows-Wheeler transform finds repeated strings of any place and number,
but only in text that one task holds. So the corpus is first dealt out by
content: every window of the minimum length is named by its anchor, the
short string inside it whose hash is smallest. Equal windows have equal
anchors, so they meet under one key wherever they stand. Neighbouring windows
with the same anchor form one segment.

Segments that are equal as a whole are repeated as a whole, and their hashes
say so. Only segments that share an anchor and differ need their text: near
copies, and passages in new surroundings. Each distinct one goes to a task
that builds the transform over its share of anchors and finds common prefixes
by interval expansion: intervals of suffixes grow backward by one character a
round, each round settles the places where neighbouring suffixes differ at
that depth, and what is left at the minimum length is repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sheetforge.session import stored

PIECE = 1 << 19  # windows hashed at a time
PLACE_BITS = np.uint64((1 << 21) - 1)
BASE, MIX = 0x9E3779B97F4A7C15 | 5, np.uint64(0xD6E8FEB86659FD93)
BLOCK, MOST_TEXTS = 1 << 20, 60_000  # bytes and texts transformed at a time
KEYS = ["k1", "k2", "doc_id"]
RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()),
])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Cutter:
    """Cuts texts into segments of windows that share an anchor."""

    def __init__(self, length: int):
        self.length, self.short = length, max(length // 4, 1)
        n = 2 * (PIECE + length) + 1
        self.up, self.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self.value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

    def cut(self, texts: list[bytes]) -> Iterator[dict[str, np.ndarray]]:
        """``row, start, size, first, anchor, whole``: segments of each text, in bytes.

        ``first`` places the first window from the anchor; ``anchor`` and
        ``whole`` are hashes of the anchor and of the whole segment."""
        held, size = [], 0
        for row, text in enumerate(texts):
            for at in range(0, len(text) - self.length + 1, PIECE):
                piece = text[at:at + PIECE + self.length - 1]
                if size + len(piece) > PIECE + self.length:
                    yield self._cut(held)
                    held, size = [], 0
                held.append((row, at, piece))
                size += len(piece)
        if held:
            yield self._cut(held)

    def _cut(self, pieces: list[tuple[int, int, bytes]]) -> dict[str, np.ndarray]:
        text = np.frombuffer(b"".join(p for _, _, p in pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) for _, _, p in pieces])
        begins = np.r_[0, ends[:-1]]
        sums = np.r_[np.uint64(0), np.cumsum(self.value[text] * self.up[:len(text)])]
        h = (sums[self.short:] - sums[:-self.short]) * self.down[:len(text) - self.short + 1]
        h = (h ^ (h >> np.uint64(32))) * MIX
        h ^= h >> np.uint64(29)
        # The place in the low bits makes the leftmost of equal minima win.
        low, reach, span = (h & ~PLACE_BITS) | np.arange(len(h), dtype=np.uint64), 1, self.length - self.short + 1
        while reach < span:
            step = min(reach, span - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        inside = np.zeros(len(text) + 1, dtype=np.int8)
        np.add.at(inside, begins, 1)
        np.add.at(inside, ends - self.length + 1, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        anchor = (low[at] & PLACE_BITS).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
        start, end = at[new], at[np.r_[new[1:], len(at)] - 1] + self.length
        piece = np.searchsorted(begins, start, side="right") - 1
        whole = (sums[end] - sums[start]) * self.down[start]
        rows, offsets = np.array([r for r, _, _ in pieces]), np.array([o for _, o, _ in pieces])
        return {
            "row": rows[piece], "start": start - begins[piece] + offsets[piece], "size": end - start, "first": start - anchor[new],
            "anchor": h[anchor[new]].view(np.int64), "whole": (whole ^ (whole >> np.uint64(32))).view(np.int64),
        }


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, ordered by at least their first ``depth`` codes."""
    n, reach = len(codes), 4
    padded = np.r_[codes, np.zeros(4, codes.dtype)].astype(np.uint64)
    key = (padded[:n] << np.uint64(48)) | (padded[1:n + 1] << np.uint64(32)) | (padded[2:n + 2] << np.uint64(16)) | padded[3:n + 3]
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
        if reach >= depth or rank[order[-1]] == n:
            return order
        key = rank << np.uint64(32)
        key[:-reach] |= rank[reach:]
        reach *= 2


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, the starts of all ``length``-byte strings that also start elsewhere in ``texts``."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.uint16) + np.uint16(len(texts) + 1)
    codes[ends - 1] = np.arange(1, len(texts) + 1)  # each end differs from all else
    n, order = len(codes), suffix_order(codes, length + 1)
    before = codes[order - 1]
    step = np.empty(n, dtype=np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(n)
    differs = np.zeros(n + 1, dtype=bool)  # from the suffix before it, within the depth reached
    differs[[0, n]] = True
    lo, size = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(lo):
            break
        interval = np.repeat(np.arange(len(lo)), size)
        rows = np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size) + lo[interval]
        to = step[rows]
        sort = np.argsort(to)
        to, interval, added = to[sort], interval[sort], before[rows[sort]]
        first = np.flatnonzero(np.r_[True, (interval[1:] != interval[:-1]) | (added[1:] != added[:-1])])
        last = np.r_[first[1:], len(to)]
        new = ~differs[to[last - 1] + 1]
        lo, size = to[first][new], (last - first)[new]
        differs[lo + size] = True
    same = np.flatnonzero(~differs)
    places = np.unique(np.r_[order[same - 1], order[same]])
    owner = np.searchsorted(ends, places, side="right")
    parts = np.split(places - np.r_[0, ends[:-1]][owner], np.searchsorted(owner, np.arange(1, len(texts))))
    return parts


def runs(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Byte ranges that windows at sorted ``starts`` cover, touching ones joined."""
    if len(starts):
        new = np.flatnonzero(np.r_[True, starts[1:] > starts[:-1] + length])
        yield from ((int(a), int(b) + length) for a, b in zip(starts[new], starts[np.r_[new[1:], len(starts)] - 1]))


def narrowed(texts: list[bytes], first: list[int], length: int) -> list[np.ndarray]:
    """``repeated_windows`` for more texts around one anchor than a block holds.

    ``first`` places each text's first window from the anchor, so equal windows
    have equal places. Texts are cut to half their range of places again and
    again. Equal cuts are merged, and cuts that differ in what all windows of
    the range share part ways, until each group fits.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    work = [(-length, length, list(enumerate(first)), texts)]
    while work:
        lo, hi, owners, cuts = work.pop()
        merged = defaultdict(list)
        for (i, at), t in zip(owners, cuts):
            merged[t].append((i, at))
        alone = len(merged) == 1
        fits = alone or sum(map(len, merged)) <= BLOCK and len(merged) < MOST_TEXTS
        if fits:
            hits = [np.empty(0, np.int64)] if alone else repeated_windows(list(merged), length)
            for (t, same), starts in zip(merged.items(), hits):
                if len(same) > 1:
                    starts = np.arange(len(t) - length + 1)
                for i, at in same:
                    found[i].append(starts + at - first[i])
            continue
        groups = defaultdict(lambda: ([], []))
        middle = (lo + hi) // 2
        for t, same in merged.items():
            at = same[0][1]
            for a, b in ((lo, middle), (middle, hi)):
                x, y = max(a, at), min(b, at + len(t) - length + 1)
                if x < y:
                    shared = t[b - 1 - at:a + length - at] if b - a <= length else b""
                    owned, part = groups[a, b, shared]
                    owned += [(i, x) for i, _ in same]
                    part += [t[x - at:y - 1 + length - at]] * len(same)
        work += [(a, b, *group) for (a, b, _), group in groups.items() if len(group[0]) > 1]
    return [np.unique(np.concatenate(f)) if f else np.empty(0, np.int64) for f in found]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in tables of about ``BLOCK`` bytes of text; an anchor is never split."""
    held = None
    for b in batches:
        held = pa.concat_tables([held, pa.table(b)]) if held else pa.table(b)
        anchors, sizes = held["anchor"].to_numpy(), held["size"].to_numpy()
        new = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.empty(0, np.int64)
        block = (np.cumsum(sizes) - sizes)[new] // BLOCK
        cuts = [0, *new[1:][block[1:] != block[:-1]]]
        for a, z in zip(cuts, cuts[1:]):
            yield held.slice(a, z - a)
        held = held.slice(cuts[-1])
    if held:
        yield held


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``k1, k2, spans``: byte ranges to remove from each distinct text of ``docs(doc_id, k1, k2, text)``.

    Equal texts lose the same bytes, so two hashes of the text name it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(length)
        for b in batches:
            for found in cutter.cut(b["text"].to_pylist()):
                row = pa.array(found.pop("row"))
                yield pa.RecordBatch.from_arrays([*[b[c].take(row) for c in KEYS], *map(pa.array, found.values())], [*KEYS, *found])

    long_texts = docs.filter(F.octet_length("text") >= length).select(*KEYS, "text")
    segments = stored(long_texts.mapInArrow(cut, longs(*KEYS, "start", "size", "first", "anchor", "whole")), "segments")
    kinds = segments.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*KEYS, "start", "size", "first")).alias("at"))
    kinds = kinds.withColumn("others", F.count("*").over(W.partitionBy("anchor")) - 1)
    kinds = stored(kinds.filter("n > 1 or others > 0"), "kinds")

    copies = segments.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    copies = copies.select("k1", "k2", F.col("start").alias("from"), (F.col("start") + F.col("size")).alias("to"))

    wanted = kinds.filter("others > 0").groupBy("at.k1", "at.k2", F.col("at.doc_id").alias("of")).agg(
        F.collect_list(F.struct("anchor", "n", "at.start", "at.size", "at.first")).alias("wanted")
    )
    cut_out = lambda x: F.substring("text", (x["start"] + 1).cast("int"), x["size"].cast("int"))
    texts = docs.join(wanted, ["k1", "k2"]).filter(F.col("doc_id").eqNullSafe(F.col("of")))
    texts = texts.select("k1", "k2", F.explode(F.transform("wanted", lambda x: F.struct(x.alias("of"), cut_out(x).alias("text")))).alias("x"))
    texts = texts.select("k1", "k2", "x.of.*", "x.text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = block["text"].to_pylist()
            if sum(map(len, texts)) <= 2 * BLOCK and len(texts) < MOST_TEXTS:
                hits = repeated_windows(texts, length)
            else:
                hits = narrowed(texts, block["first"].to_pylist(), length)
            rows = [
                {"k1": k1, "k2": k2, "from": start + a, "to": start + b}
                for k1, k2, n, start, at in zip(*(block[c].to_pylist() for c in ("k1", "k2", "n", "start")), hits)
                if n == 1 for a, b in runs(at, length)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int64()) for c in ("k1", "k2", "from", "to")]))

    alike = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, longs("k1", "k2", "from", "to"))
    return copies.union(alike).groupBy("k1", "k2").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def longs(*names: str) -> str:
    return ", ".join(f"`{n}` long" for n in names)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs(doc_id, text)``.

    Removes each byte of a UTF-8 text that lies in a string of ``length`` bytes
    which also starts anywhere else, in the same text or another; all copies
    go. ``kept`` holds the other bytes, joined, and may cut a character in
    two. Null texts count as empty. Repeated rows are repeats of each other.
    Null ids stay; other columns are ignored; an empty table gives an empty
    result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = rows.withColumns({"k1": F.xxhash64("text"), "k2": F.xxhash64(F.lit(1), "text")})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc_id, text, spans in zip(b["doc_id"].to_pylist(), b["text"], b["spans"]):
                text, kept, at, gone, n = text.as_py(), [], 0, 0, 0
                for span in sorted((s["from"], s["to"]) for s in spans.as_py() or ()):
                    if span[0] > at or not n:
                        kept.append(text[at:span[0]])
                        at, n = span[0], n + 1
                    gone += max(span[1] - at, 0)
                    at = max(at, span[1])
                kept.append(text[at:])
                out.append({"doc_id": doc_id, "n_bytes": len(text), "n_removed": gone, "n_spans": n, "kept": b"".join(kept)})
            yield pa.RecordBatch.from_pylist(out, RESULT)

    joined = rows.join(repeated_spans(rows, length), ["k1", "k2"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, longs("doc_id", "n_bytes", "n_removed", "n_spans") + ", kept binary")


def repeat_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """``without_repeats`` with a digest in place of the kept bytes."""
    return without_repeats(docs, length).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

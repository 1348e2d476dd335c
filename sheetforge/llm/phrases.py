"""Phrases whose words occur together far more often than by chance.

Words get numbers by their frequency, and the texts become arrays of these
numbers in blocks of bounded size. Two neighbouring numbers are a cell of a
square of all pairs, which is cut into tiles. Frequent words have small
numbers, so a few tiles near the corner hold most pairs: their cells are
counted in place, one counter per address. The pairs in the many nearly empty
tiles are sorted and counted as runs.

A phrase of three words is two overlapping pairs. So the pairs that are
frequent get numbers by frequency too and take the words' places in the
blocks, and the same count gives phrases of three words, then four and five. A
phrase cannot be frequent unless both its parts are, so blocks shrink each time.

Counts of all blocks are summed by Spark, and each block gets back only the
numbers of what occurs in it. Nothing is held that grows with the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sheetforge.operators.joins import sized_broadcast
from sheetforge.session import stored

BLOCK = 2 << 20  # bytes of text in one block, about
LONGEST = 5
SIDE, DENSE = 1 << 10, 1 << 17  # numbers along a tile; pairs from which a tile gets a counter per cell
BREAK = b"\xff"  # between pieces; no UTF-8 text has this byte
PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" ")


def _slices(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` cut between words, each part of about ``size`` bytes."""
    start = 0
    while len(data) - start > size:
        end = max(data.rfind(c, start + 1, start + size) for c in (b" ", BREAK))
        if end < 0:
            end = min((e for c in (b" ", BREAK) if (e := data.find(c, start + size)) > 0), default=len(data))
        yield data[start:end]
        start = end
    yield data[start:]


def _numbered(words: list[bytes], known: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The block's own number of every word (-1: break), the distinct words and their counts without the first ``known``."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct, slots = coded.dictionary, coded.indices.to_numpy()
    counts = np.bincount(slots[known:], minlength=len(distinct))
    gap = distinct.index(BREAK).as_py()
    if gap >= 0:
        counts[gap], slots = 0, np.where(slots == gap, -1, slots)
    used = np.array([w != BREAK for w in distinct.to_pylist()], dtype=bool)
    return (np.cumsum(used) - 1)[slots] * (slots >= 0) - (slots < 0), distinct.filter(pa.array(used)), counts[used]


def _word_blocks(size: int):
    """Cuts texts (``lang, text``) into blocks of one language.

    A text that goes on in the next block repeats its last words there, as
    ``known`` entries whose counts are taken already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        sizes: Counter[str] = Counter()

        def block(lang: str, data: list[bytes], before: list[bytes]) -> tuple[pa.RecordBatch, list[bytes]]:
            words = before + (b" " + BREAK + b" ").join(data).replace(BREAK, b" " + BREAK + b" ").split()
            slots, distinct, counts = _numbered(words, len(before))
            return pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([len(before)]), pa.array([slots.astype(np.int32).tobytes()]),
                 pa.array([distinct.cast(pa.string()).to_pylist()], pa.list_(pa.string())), pa.array([counts.tolist()], pa.list_(pa.int64()))],
                ["lang", "known", "slots", "items", "counts"],
            ), words[1 - LONGEST:]

        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                data = text.as_py().lower().translate(PLAIN)
                if len(data) > size:
                    before: list[bytes] = []
                    for part in _slices(data, size):
                        out, before = block(lang, [part], before)
                        yield out
                    continue
                waiting[lang].append(data)
                sizes[lang] += len(data) + 1
                if sum(sizes.values()) > 2 * size:
                    most = max(sizes, key=sizes.get)
                    del sizes[most]
                    yield block(most, waiting.pop(most), [])[0]
        for k, data in waiting.items():
            yield block(k, data, [])[0]

    return run


def count_pairs(left: np.ndarray, right: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers (left, right), their counts where ``fresh``, and the place of every pair among them."""
    tile = (left // SIDE) << 32 | right // SIDE
    cell = left % SIDE * SIDE + right % SIDE
    order = np.argsort(tile, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(tile[order]) != 0]) if len(tile) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(tile)])
    place, firsts, counts = np.empty(len(tile), np.int64), [], []
    sparse, done = np.ones(len(tile), dtype=bool), 0
    for s, n in zip(starts[sizes >= DENSE], sizes[sizes >= DENSE]):
        here = order[s:s + n]
        sparse[here] = False
        used = np.flatnonzero(np.bincount(cell[here], minlength=SIDE * SIDE))
        at = np.empty(SIDE * SIDE, np.int64)
        at[used] = np.arange(len(used))
        place[here] = at[cell[here]] + done
        firsts.append((used // SIDE + left[here[0]] // SIDE * SIDE, used % SIDE + right[here[0]] // SIDE * SIDE))
        counts.append(np.bincount(cell[here][fresh[here]], minlength=SIDE * SIDE)[used])
        done += len(used)
    rest = np.flatnonzero(sparse)
    rest = rest[np.lexsort((cell[rest], tile[rest]))]
    new = np.r_[True, (np.diff(tile[rest]) != 0) | (np.diff(cell[rest]) != 0)] if len(rest) else np.empty(0, bool)
    run = np.cumsum(new) - 1
    place[rest] = run + done
    firsts.append((left[rest[new]], right[rest[new]]))
    counts.append(np.bincount(run[fresh[rest]], minlength=int(new.sum())))
    return np.concatenate([f[0] for f in firsts]), np.concatenate([f[1] for f in firsts]), np.concatenate(counts), place


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the entries of each block by pairs of frequent neighbours."""
    for b in batches:
        for i in range(b.num_rows):
            lang, known, data, at, numbers = (c[i] for c in b.columns)
            slots = np.frombuffer(data.as_buffer(), np.int32)
            names = np.full(int(slots.max(initial=-1)) + 2, -1, np.int64)  # the last one is for breaks
            names[at.values.to_numpy()] = numbers.values.to_numpy()
            known = known.as_py()
            ids = names[slots]
            both = (ids[:-1] >= 0) & (ids[1:] >= 0)
            fresh = np.arange(1, len(ids)) >= known
            at = np.flatnonzero(both)
            left, right, counts, place = count_pairs(ids[:-1][at], ids[1:][at], fresh[at])
            pairs = np.full(len(both), -1, np.int32)
            pairs[at] = place
            # A single break stands for all entries between two runs.
            keep = both | np.r_[False, both[:-1]]
            known = int(keep[:max(known - 1, 0)].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()]), pa.array([known]), pa.array([pairs[keep].tobytes()]),
                 *[pa.array([x], pa.list_(pa.int64())) for x in (left, right, counts)]],
                ["lang", "known", "slots", "left", "right", "counts"],
            )


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``id`` from 0 by descending ``a``, without sorting them in one task.

    Each range of the sorted rows is numbered on its own and starts where the ones before end.
    """
    rest = [c for c in rows.columns if c != "a"]
    ranges = rows.repartitionByRange(F.desc("a"), *rest).sortWithinPartitions(F.desc("a"), *rest)
    placed = stored(ranges.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    # One row per task that wrote a range.
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("start"))
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        *rows.columns, (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("id")
    )


def phrase_counts(docs: DataFrame, least: int = 100, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 5 words that occur ``least`` times or more in a language, and the number of words of each language.

    Phrases: ``lang, words, phrase, a, l, r, longer``. ``a`` counts them,
    ``l`` and ``r`` hold the counts of both parts for every cut, and
    ``longer`` the highest count of a phrase that is longer by one word.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    blocks = rows.mapInArrow(_word_blocks(block), "lang string, known long, slots binary, items array<string>, counts array<long>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    cells = blocks.select("block", "lang", F.posexplode(F.arrays_zip("items", "counts"))).select("block", "lang", F.col("pos").alias("slot"), "col.*")
    words = cells.groupBy("lang", "items").agg(F.sum("counts").alias("a"))
    totals = stored(words.groupBy("lang").agg(F.sum("a").alias("n")), "word-totals")
    level = numbered(words.filter(F.col("a") >= least), "words")
    found = level.select("id", "lang", F.lit(1).alias("words"), F.col("items").alias("phrase"), F.col("items").alias("last"), "a", *[F.array().cast("array<long>").alias(c) for c in "lr"])
    key, levels = ["lang", "items"], []
    for size in range(2, LONGEST + 1):
        # Without the broadcast, all cells would be shuffled to find the few that are frequent.
        names = cells.join(sized_broadcast(level.select(*key, "id")), key).groupBy("block").agg(F.collect_list(F.struct("slot", "id")).alias("names"))
        entries = blocks.join(names, "block").select("lang", "known", "slots", "names.slot", "names.id")
        blocks = entries.mapInArrow(_pair_blocks, "lang string, known long, slots binary, left array<long>, right array<long>, counts array<long>")
        blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "pair-blocks")
        cells = blocks.select("block", "lang", F.posexplode(F.arrays_zip("left", "right", "counts"))).select("block", "lang", F.col("pos").alias("slot"), "col.*")
        key = ["lang", "left", "right"]
        level = numbered(cells.groupBy(key).agg(F.sum("counts").alias("a")).filter(F.col("a") >= least), "pairs")
        longer = level.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
        levels.append(found.join(longer, "id", "left"))
        first = found.select(F.col("id").alias("left"), "phrase", F.col("a").alias("before"), F.col("l").alias("cuts"))
        second = found.select(F.col("id").alias("right"), "last", F.col("a").alias("after"), "r")
        found = stored(level.join(first, "left").join(second, "right").select(
            "id", "lang", F.lit(size).alias("words"), F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
            F.array_append("cuts", F.col("before")).alias("l"), F.array_prepend("r", F.col("after")).alias("r"),
        ), "phrases")
    levels.append(found.withColumn("longer", F.lit(None).cast("long")))
    whole = levels[0]
    for other in levels[1:]:
        whole = whole.union(other)
    return whole.drop("id", "last"), totals


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` at the lowest cut; products take up to 38 digits."""
    wide = lambda c: c.cast("decimal(20,0)")
    score = lambda l, r: F.call_function("div", 1000 * wide(F.col("a")) * wide(F.col("n")), wide(l) * wide(r))
    cuts = F.zip_with("l", "r", lambda l, r: F.struct(score(l, r).alias("score"), l.alias("l"), r.alias("r")))
    lowest = F.array_min(F.transform(cuts, lambda c, i: F.struct(c["score"].alias("score"), i.alias("k"), c["l"].alias("l"), c["r"].alias("r"))))
    return phrases.join(F.broadcast(totals), "lang").withColumn("cut", lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, within: int = 100, block: int = BLOCK) -> DataFrame:
    """The ``most`` best phrases of 2 to 5 words per language of ``docs(lang, text)``.

    A phrase is a run of words without punctuation or line break between
    them. Its score compares its count ``a`` with what its two parts (``l`` and
    ``r`` times among ``n`` words) let expect: 1000 a n / (l r), rounded down,
    at the cut where that is lowest, the first one if several are. Phrases that
    mostly occur inside one longer frequent phrase are left out: from
    ``within`` percent of their count on. Ties go to the higher count, then by
    phrase. A null lang is ``und``, a null text is empty, repeated rows count
    again, other columns are ignored, and an empty table gives an empty result.
    """
    phrases, totals = phrase_counts(docs, least, block)
    kept = phrases.filter((F.col("words") > 1) & (F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a"))))
    rows = scored(kept, totals)
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

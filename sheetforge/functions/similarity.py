"""Token-sort similarity of station names.

The score of two names is ``200 * LCS / (len_a + len_b)`` on their token-sort
forms, where LCS is the length of the longest common character subsequence;
two empty names score 0. Spark has no LCS function (``levenshtein`` is a
different metric), so the score runs in an Arrow-batched pandas UDF using the
bit-parallel LCS recurrence of Hyyrö (2004): one pass over the second string
with word-sized bit operations, O(len_b) big-integer steps per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str | None, b: str | None) -> float:
    """``200 * LCS / (len_a + len_b)``; 0 when both are empty."""
    a = a or ""
    b = b or ""
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


def _byte_codes(strings: np.ndarray, width: int) -> np.ndarray:
    """ASCII strings as a zero-padded ``(n, width)`` byte matrix."""
    if width == 0:
        return np.zeros((len(strings), 0), dtype=np.uint8)
    return np.array(strings.tolist(), dtype=f"S{width}").view(np.uint8).reshape(len(strings), width)


def ratios(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Scores of many pairs at once.

    ASCII pairs whose first string fits in 64 characters run the
    bit-parallel recurrence on ``uint64`` vectors: the match masks are built
    one character position at a time for the whole batch, and each position
    of the second strings is one step of a few numpy operations. Other pairs
    take the scalar path.
    """
    a = a.fillna("").astype(str).to_numpy(dtype=object)
    b = b.fillna("").astype(str).to_numpy(dtype=object)
    n = len(a)
    la = np.fromiter((len(x) for x in a), dtype=np.int64, count=n)
    lb = np.fromiter((len(x) for x in b), dtype=np.int64, count=n)
    ascii_ = np.fromiter((x.isascii() and y.isascii() for x, y in zip(a, b)), dtype=bool, count=n)
    lcs = np.zeros(n, dtype=np.int64)
    both = (la > 0) & (lb > 0)
    fast = both & ascii_ & (la <= 64)
    for i in np.nonzero(both & ~fast)[0]:
        lcs[i] = lcs_length(a[i], b[i])
    idx = np.nonzero(fast)[0]
    if len(idx):
        wa, wb = int(la[idx].max()), int(lb[idx].max())
        ca = _byte_codes(a[idx], wa)
        cb = _byte_codes(b[idx], wb)
        # Compact alphabet; code 0 (padding) maps to an always-empty mask.
        used = np.unique(np.concatenate([ca.ravel(), cb.ravel(), np.zeros(1, dtype=np.uint8)]))
        lut = np.zeros(256, dtype=np.int64)
        lut[used] = np.arange(len(used))
        ka, kb = lut[ca], lut[cb]
        m = len(idx)
        rows = np.arange(m)
        masks = np.zeros((m, len(used)), dtype=np.uint64)
        for p in range(wa):
            masks[rows, ka[:, p]] |= np.uint64(1 << p)
        masks[:, 0] = 0
        la_f = la[idx].astype(np.uint64)
        full = np.where(la_f == 64, np.uint64(0xFFFFFFFFFFFFFFFF), (np.uint64(1) << la_f) - np.uint64(1))
        v = full.copy()
        with np.errstate(over="ignore"):
            for j in range(wb):
                u = v & masks[rows, kb[:, j]]
                v = ((v + u) | (v - u)) & full
        lcs[idx] = la[idx] - np.bitwise_count(v).astype(np.int64)
    total = la + lb
    out = np.zeros(n, dtype=np.float64)
    nz = total > 0
    out[nz] = 200.0 * lcs[nz] / total[nz]
    return out


@F.pandas_udf(T.DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(ratios(a, b), dtype="float64")


def similarity(a: Column, b: Column) -> Column:
    """Similarity score of two token-sort name columns (0-100)."""
    return _ratio_udf(a, b)


# ---------------------------------------------------------------- best match of each name

_BINS = 41  # the letters a to z, and 15 for digits, the space and anything else
_LEVELS = 3  # characters of one bin that a signature tells apart
_FIRST = 1024  # characters in the names compared first, those with the highest bounds


def _characters(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each name, and the bins of all their characters one after the other."""
    lengths = np.fromiter((len(x) for x in names), dtype=np.int64, count=len(names))
    points = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    return lengths, np.where((points >= ord("a")) & (points <= ord("z")), points - ord("a"), 26 + points % 15)


def _signatures(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character counts of each name in two words, how many characters these leave out, and the full counts.

    Bit ``k`` of a bin is set if more than ``k`` characters of the name fall into it.
    """
    n = len(names)
    lengths, bins = _characters(names)
    counts = np.bincount(np.repeat(np.arange(n), lengths) * _BINS + bins, minlength=n * _BINS).reshape(n, _BINS)
    words = np.zeros((2, n), dtype=np.uint64)
    for i in range(_BINS):
        for k in range(_LEVELS):
            word, bit = divmod(i * _LEVELS + k, 64)
            words[word] |= (counts[:, i] > k).astype(np.uint64) << np.uint64(bit)
    return words, lengths - np.minimum(counts, _LEVELS).sum(axis=1), counts.astype(np.int32)


def _scores(query: str, names: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scores of one name with others; bit-parallel over all of them if it fits in a machine word."""
    if len(query) > 64 or not query.isascii() or not all(map(str.isascii, names)):
        lcs = np.fromiter((lcs_length(query, x) for x in names), dtype=np.int64, count=len(names))
        return 200.0 * lcs / (lengths + len(query))
    codes = _byte_codes(names, int(lengths.max()))
    masks = np.zeros(256, dtype=np.uint64)
    for i, ch in enumerate(query.encode("ascii")):
        masks[ch] |= np.uint64(1 << i)
    full = np.uint64((1 << len(query)) - 1)
    v = np.full(len(names), full)
    for j in range(codes.shape[1]):
        u = v & masks[codes[:, j]]
        v = ((v + u) | (v - u)) & full
    return 200.0 * (len(query) - np.bitwise_count(v).astype(np.int64)) / (lengths + len(query))


def near_matches(
    queries: np.ndarray, names: np.ndarray, rows: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`best_matches`, but only for queries with a name at most two characters away; others get -1.

    Two names are that near if two characters, left out of either, make them
    equal. From seven characters on, no name further away scores as high. The
    near names are looked up, not searched for: each name has the sum of one
    random number per character, and a change of two characters changes the sum
    in one of about two thousand ways. No name may be empty.
    """
    scores, found = np.full(len(queries), -1.0), np.zeros(len(queries), dtype=np.int64)
    keys = np.random.default_rng(0).integers(1, 1 << 63, _BINS, dtype=np.uint64)

    def sums(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths, bins = _characters(texts)
        return np.add.reduceat(keys[bins], np.cumsum(lengths) - lengths), lengths, np.unique(bins)

    of_names, lengths, used = sums(names)
    of_queries, q_lengths, q_used = sums(queries)
    order = np.argsort(of_names)
    names, rows, lengths, of_names = names[order], rows[order], lengths[order], of_names[order]
    one = keys[np.union1d(used, q_used)]
    one = np.concatenate([np.zeros(1, dtype=np.uint64), one, ~one + np.uint64(1)])
    changes = np.unique(one[:, None] + one)
    shift = np.uint64(64 - 22)  # most sums that no name has are ruled out by their first bits
    taken = np.zeros(1 << 22, dtype=bool)
    taken[of_names >> shift] = True
    for i in np.nonzero(q_lengths >= 7)[0]:
        sought = of_queries[i] + changes
        sought = sought[taken[sought >> shift]]
        first = np.searchsorted(of_names, sought, "left")
        n = np.searchsorted(of_names, sought, "right") - first
        if not n.sum():
            continue
        at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        s = _scores(queries[i], names[at], lengths[at])
        best = s.argmax()
        apart = (lengths[at[best]] + q_lengths[i]) * (1 - s[best] / 100)
        if s[best] >= threshold and apart < 2.5:
            scores[i], found[i] = s[best], rows[at[s == s[best]]].min()
    return scores, found


def best_matches(
    queries: np.ndarray, names: np.ndarray, rows: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Highest score of each query with any of ``names``, and the smallest of their ``rows`` that has it.

    Queries below ``threshold`` everywhere get score -1. Exact, although few
    pairs are compared: a common subsequence uses no character more often than
    either name holds it, which bounds every score from above by a few bit
    operations. The names with the highest bounds are compared first, then
    those whose bound reaches the best score so far. Names of similar length
    come before all others, as a high score rules these out.
    """
    lengths = np.fromiter((len(x) for x in names), dtype=np.int64, count=len(names))
    order = np.argsort(lengths, kind="stable")
    names, rows, lengths = names[order], rows[order], lengths[order]
    words, rest, counts = _signatures(names)
    q_words, q_rest, q_counts = _signatures(queries)
    scores, found = np.full(len(queries), -1.0), np.zeros(len(queries), dtype=np.int64)
    levels = [x for x in (90.0, 75.0) if x > threshold] + [threshold]
    for i, query in enumerate(queries):
        n = len(query)
        for level in levels:
            # Only these lengths can score `level`; the margin covers rounding.
            lo = np.searchsorted(lengths, n * level / (200.0 - level) - 1e-6, "left")
            hi = np.searchsorted(lengths, n * (200.0 - level) / max(level, 1e-9) + 1e-6, "right")
            if lo == hi:
                continue
            common = np.bitwise_count(words[0, lo:hi] & q_words[0, i]) + np.bitwise_count(words[1, lo:hi] & q_words[1, i])
            bound = 200.0 * (common + np.minimum(rest[lo:hi], q_rest[i])) / (lengths[lo:hi] + n)
            at = np.nonzero(bound >= level)[0]
            if q_rest[i]:
                common = np.minimum(counts[lo + at], q_counts[i]).sum(axis=1)
                bound[at] = 200.0 * common / (lengths[lo + at] + n)
                at = at[bound[at] >= level]
            k = max(4, _FIRST // n)
            if len(at) > k:
                first = at[np.argpartition(-bound[at], k)[:k]]
                least = max(level, _scores(query, names[lo + first], lengths[lo + first]).max())
                at = at[bound[at] >= least]
            if not len(at):
                continue
            s = _scores(query, names[lo + at], lengths[lo + at])
            if s.max() >= level:
                scores[i] = s.max()
                found[i] = rows[lo + at[s == s.max()]].min()
                break
    return scores, found

"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each match starts as single bytes. The
neighbours whose union has the lowest rank in the vocabulary merge, the
leftmost first, until no union is in it. A segment tree over the byte places
holds the lowest rank of every range, so the next merge stands at its root,
and a merge changes only the pairs of its live neighbours: a few steps up the
tree, also in a match of a million bytes.

Ranks come from the caller, in lines of a base64 token and its rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English endings, then letters, numbers or other signs with a space before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = 1 << 62  # no pair here
PLACES = 40  # bits for the place beside the rank
LAST_PLACE = (1 << PLACES) - 1
WIDTH = 16  # values below one node of the tree
SLICE = 1 << 20  # characters split at a time
REMEMBERED = 1 << 19  # matches whose ids a task keeps
SENT = 1 << 20  # ids sent at a time, about


class Known(dict):
    """Ids of the matches met so far; others are computed when asked for."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, match: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[match] = out = tuple(self.merge(match.encode()))
        return out


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: bytes):
        lines = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.split = regex.compile(SPLIT)
        self.known = Known(self.merge)

    def merge(self, data: bytes) -> list[int]:
        """Ids of one match."""
        if data in self.ids:
            return [self.ids[data]]
        n, rank = len(data), self.ids.get
        end = list(range(1, n + 1))  # where the live part that starts here ends
        before = list(range(-1, n))  # where the live part before the one that starts here starts
        # Leaves hold rank and place, so that the least one is the leftmost of the lowest rank.
        leaves = [NONE if (r := rank(data[i:i + 2])) is None else r << PLACES | i for i in range(n - 1)] + [NONE]
        tree = [leaves]
        while len(tree) == 1 or len(tree[-1]) > 1:
            tree.append([min(tree[-1][i:i + WIDTH]) for i in range(0, len(tree[-1]), WIDTH)])
        steps, root = list(zip(tree, tree[1:])), tree[-1]
        while (least := root[0]) < NONE:
            i = least & LAST_PLACE
            gone = end[i]
            stop = end[i] = end[gone]
            leaves[i] = leaves[gone] = NONE
            if stop < n:
                before[stop] = i
                if (r := rank(data[i:end[stop]])) is not None:
                    leaves[i] = r << PLACES | i
            left = before[i] if i else 0
            if i:
                r = rank(data[left:stop])
                leaves[left] = NONE if r is None else r << PLACES | left
            for lower, upper in steps:
                left, i, gone = left // WIDTH, i // WIDTH, gone // WIDTH
                upper[i] = min(lower[i * WIDTH:i * WIDTH + WIDTH])
                if left != i:
                    upper[left] = min(lower[left * WIDTH:left * WIDTH + WIDTH])
                if gone != i:
                    upper[gone] = min(lower[gone * WIDTH:gone * WIDTH + WIDTH])
        out, i = [], 0
        while i < n:
            out.append(rank(data[i:end[i]]))
            i = end[i]
        return out

    def matches(self, text: str) -> Iterator[list[str]]:
        """All matches of the split pattern, a slice of the text at a time."""
        at, size = 0, SLICE
        while at < len(text):
            found = self.split.findall(text, at, at + size)
            end = at + sum(map(len, found))
            if at + size < len(text):
                # What ends here may go on behind the slice, and an ending such as 'll may have lost its last letter.
                while found and end > at + size - 2:
                    end -= len(found.pop())
                if not found:
                    size *= 2
                    continue
            yield found
            at, size = end, SLICE

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for found in self.matches(text):
            out.extend(chain.from_iterable(map(self.known.__getitem__, found)))
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> BytePairs:
    """The encoder of a vocabulary; a worker process keeps it for its next tasks."""
    return BytePairs(ranks)


def _replaced(rows: DataFrame, column: str, kind: T.DataType, convert) -> DataFrame:
    """``rows`` with ``column`` converted value by value, sent on in batches of bounded size."""
    others = [c for c in rows.columns if c != column]
    schema = T.StructType([*[rows.schema[c] for c in others], T.StructField(column, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            *rest, values = b.columns
            done, first, held = [], 0, 0
            for i, v in enumerate(values, 1):
                done.append(convert(v.values.to_numpy().tolist() if isinstance(v, pa.ListScalar) else v.as_py()))
                held += len(done[-1])
                if held > SENT or i == len(values):
                    kept = [c.slice(first, i - first) for c in rest]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(done, pa.binary() if isinstance(kind, T.BinaryType) else pa.list_(pa.int32()))], [*others, column])
                    done, first, held = [], i, 0

    return rows.select(*others, column).mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``.

    A null or empty text has no ids. Special tokens have no meaning: their
    names are ordinary text. Repeated rows stay, other columns are dropped, and
    an empty table gives an empty result. ``ranks`` is the content of the rank
    file, which must hold every single byte.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("ids"))
    return _replaced(rows, "ids", T.ArrayType(T.IntegerType()), lambda text: encoder(ranks).encode(text))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the UTF-8 bytes that ``ids`` stand for in place of ``ids``."""
    return _replaced(encoded, "ids", T.BinaryType(), lambda ids: encoder(ranks).decode(ids)).withColumnRenamed("ids", "text")


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: how many tokens it has, and digests of their ids and of the text decoded from them."""
    coded = encode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids"
    )
    return decode(coded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))

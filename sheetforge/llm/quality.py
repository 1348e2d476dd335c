"""Document quality by attention over passages.

A document is a bag of passages of which a few may decide its quality. Every
passage is encoded by how its characters follow each other, in classes such as
lower-case letters, digits or pipes. A gated attention layer weighs the
passages, and the weighted mean is scored. Only documents are labelled; the
weights of passages are learned from those labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 1024
CLASSES = 16
HIDDEN = 16


def _byte_classes() -> np.ndarray:
    """Class of each byte value: letters, digits, blanks, kinds of punctuation, bytes of other letters."""
    out = np.full(256, 15, dtype=np.int64)
    for n, group in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".", b",;:", b"!?", b"'\"`", b"()[]{}<>", b"|/\\", b"#*", b"$%&@", b"-_=+~^"]):
        out[list(group)] = n
    out[128:] = 14
    return out


BYTE_CLASS = _byte_classes()


def encode(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage, and the first passage of each text; an empty text has one empty passage."""
    texts = [t or b"" for t in texts]
    sizes = np.array([len(t) for t in texts])
    passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.cumsum(passages) - passages
    out = np.zeros((passages.sum(), CLASSES * CLASSES), dtype=np.float32)
    for text, at, n in zip(texts, first, passages):
        c = BYTE_CLASS[np.frombuffer(text, dtype=np.uint8)]
        if len(c) > 1:
            pair = c[:-1] * CLASSES + c[1:] + np.arange(len(c) - 1) // PASSAGE_BYTES * CLASSES**2
            out[at:at + n] = np.bincount(pair, minlength=n * CLASSES**2)[:n * CLASSES**2].reshape(n, -1)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1)), first


class GatedAttention:
    """Weights passages by w(tanh(hV) * sigmoid(hU)) and scores their weighted mean."""

    def __init__(self, size: int, seed: int = 0):
        r = np.random.default_rng(seed)
        self.p = {
            "v": r.normal(0, 0.5, (size, HIDDEN)), "u": r.normal(0, 0.5, (size, HIDDEN)), "w": r.normal(0, 0.1, HIDDEN),
            "c": np.zeros(size), "b": np.zeros(1),
        }

    def forward(self, h: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        bag = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(h)]))
        t, g = np.tanh(h @ self.p["v"]), sigmoid(h @ self.p["u"])
        e = (t * g) @ self.p["w"]
        e = np.exp(e - np.maximum.reduceat(e, first)[bag])
        a = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"bag": bag, "t": t, "g": g, "a": a, "z": z, "score": sigmoid(z @ self.p["c"] + self.p["b"])}

    def gradients(self, h: np.ndarray, first: np.ndarray, label: np.ndarray, decay: float) -> dict[str, np.ndarray]:
        f = self.forward(h, first)
        bag, t, g, a = f["bag"], f["t"], f["g"], f["a"]
        d = (f["score"] - label) / len(label)
        # What a passage adds over its document's mean, times the error, is the slope of its weight.
        gain = h @ self.p["c"]
        slope = a * (gain - np.add.reduceat(a * gain, first)[bag]) * d[bag]
        hidden = slope[:, None] * self.p["w"]
        return {
            "v": h.T @ (hidden * g * (1 - t**2)), "u": h.T @ (hidden * t * g * (1 - g)), "w": (t * g).T @ slope,
            "c": f["z"].T @ d + decay * self.p["c"], "b": np.array([d.sum()]),
        }

    def fit(self, h: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-5) -> GatedAttention:
        mean, square = {k: np.zeros_like(x) for k, x in self.p.items()}, {k: np.zeros_like(x) for k, x in self.p.items()}
        for n in range(1, steps + 1):
            for k, x in self.gradients(h, first, label, decay).items():
                mean[k] = 0.9 * mean[k] + 0.1 * x
                square[k] = 0.999 * square[k] + 0.001 * x**2
                self.p[k] = self.p[k] - rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.999**n)) + 1e-8)
        return self


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> GatedAttention | None:
    """Learns from at most ``max_documents`` labelled documents, drawn by a hash of their ids.

    Rows with a null label or doc_id and held-out documents are not learned
    from. None if no document is left.
    """
    rows = labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out("doc_id"))
    sample = rows.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            h, first = encode(b.column(1).to_pylist())
            bags = np.split(h, first[1:]) if len(first) else []
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), pa.array([x.tobytes() for x in bags], pa.binary())], ["doc_id", "quality", "passages"]
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    bags = texts.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int")).mapInArrow(run, "doc_id long, quality int, passages binary")
    bags = bags.orderBy("doc_id", "passages").toArrow()
    if not bags.num_rows:
        return None
    parts = [np.frombuffer(x, dtype=np.float32).reshape(-1, CLASSES**2) for x in bags["passages"].to_pylist()]
    sizes = np.array([len(x) for x in parts])
    return GatedAttention(CLASSES**2).fit(np.concatenate(parts), np.cumsum(sizes) - sizes, bags["quality"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_documents: int = 4000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` is the chance of quality 1, judged by the whole text alone;
    ``predicted`` is 1 from ``threshold`` up. Null texts count as empty and
    are scored like any other. Repeated rows get equal scores. Without usable
    labels every score is 0.5. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, max_documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                h, first = encode(part.column(2).to_pylist())
                score = model.value.forward(h, first)["score"] if model.value else np.full(len(first), 0.5)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out("doc_id").alias("held_out"), F.col("text").cast("binary").alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

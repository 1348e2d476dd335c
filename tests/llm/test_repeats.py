import hashlib
import random

import numpy as np
import pytest

from sheetforge.llm import repeats


def brute(texts, length):
    """Bytes to keep of each text, by counting every window."""
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(int)) == 1)
        out.append((int(gone.sum()), len(edges), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def made_up_texts(seed, n=60):
    """Random texts with shared passages, edited copies and runs of one letter."""
    r = random.Random(seed)
    word = lambda k: "".join(r.choice("abcdé ") for _ in range(k))
    base = [word(r.randint(0, 300)) for _ in range(n // 3)]
    texts = base + [b[:50] + word(3) + b[53:] for b in base] + [word(20) + r.choice(base)[30:140] + word(20) for _ in range(n // 3)]
    return texts + ["", "a" * 200, "b" + "a" * 90, base[0], base[0], "ab" * 70]


@pytest.mark.parametrize("length", [20, 41])
def test_removes_what_brute_force_removes(spark, length):
    texts = made_up_texts(length)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1000, None, None), (None, texts[3], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = repeats.without_repeats(docs, length).collect()
    data = [(t or "").encode() for _, t, _ in rows]
    want = {i: w for (i, _, _), w in zip(rows, brute(data, length))}
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_long_text_is_cut_in_pieces(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 64)
    r = random.Random(1)
    text = bytes(r.choice(b"ab") for _ in range(500))
    cutter = repeats.Cutter(20)
    found = [(s, e) for part in cutter.cut([text, b"", text[7:]]) for s, e in zip(part["start"], part["start"] + part["size"] - 19)]
    windows = sorted(i for s, e in found for i in range(s, e))
    assert windows == sorted([*range(481), *range(474)])


def test_crowded_anchor_is_narrowed(monkeypatch):
    r = random.Random(5)
    core = bytes(r.choice(b"abcd") for _ in range(10))
    texts, first = [], []
    for _ in range(80):
        left = bytes(r.choice(b"ab") for _ in range(r.randint(3, 14)))
        right = bytes(r.choice(b"ab") for _ in range(r.randint(14, 20)))
        t = left + core + right
        texts.append(t)
        first.append(-len(left))
    texts, first = zip(*dict(zip(texts, first)).items())
    keep = [(t, f) for t, f in zip(texts, first) if len(t) >= 24]
    texts, first = [t for t, _ in keep], [f for _, f in keep]
    whole = repeats.repeated_windows(texts, 24)
    monkeypatch.setattr(repeats, "BLOCK", 300)
    for a, b in zip(whole, repeats.narrowed(texts, first, 24)):
        assert a.tolist() == b.tolist()


def test_passages_of_fifty_to_eighty_words(spark):
    # Passages on both sides of the length, the last one in every document.
    r = random.Random(9)
    words = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(3, 9))) for _ in range(n))
    passages = [words(n) for n in range(50, 81, 5)]
    texts = [f"{words(30)} {passages[i % 6]} {words(20)} {passages[6]} {words(10)}" for i in range(120)] + [words(200) for _ in range(20)]
    assert min(map(len, passages)) < 400 < len(passages[3])
    want = brute([t.encode() for t in texts], 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for x in repeats.without_repeats(docs).collect():
        assert (x.n_removed, x.n_spans, bytes(x.kept)) == want[x.doc_id]
        assert (x.n_removed > 0) == (x.doc_id < 120)


def test_empty_table(spark):
    assert repeats.repeat_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_default_length_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    want = dict(zip([r.doc_id for r in rows], brute([(r.text or "").encode() for r in rows], 400)))
    for r in repeats.repeat_report(docs).collect():
        gone, spans, kept = want[r.doc_id]
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (gone, spans, hashlib.sha256(kept).hexdigest())

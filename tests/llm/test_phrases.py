import random
import re
from collections import Counter

import numpy as np

from sheetforge.llm import phrases


def plain(rows, least, most, within=100):
    """All phrases counted one by one."""
    f, n, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = [(k[0], k[1:]) for k, a in f.items() if a >= least and len(k) > 2]
    for lang, p in frequent:
        a = f[(lang, *p)]
        if any(len(q) > len(p) and m == lang and 100 * f[(lang, *q)] >= within * a and any(q[i:i + len(p)] == p for i in range(len(q))) for m, q in frequent):
            continue
        score, k = min((1000 * a * n[lang] // (f[(lang, *p[:k])] * f[(lang, *p[k:])]), k) for k in range(1, len(p)))
        out.append((lang, -score, -a, " ".join(p).encode(), f[(lang, *p[:k])], f[(lang, *p[k:])]))
    ranked = []
    for lang in n:
        for rank, (_, s, a, p, l, r) in enumerate(sorted(x for x in out if x[0] == lang)[:most], 1):
            ranked.append((lang, rank, p.decode(), -a, l, r, n[lang], -s))
    return sorted(ranked)


def made_up_rows():
    r = random.Random(2)
    words = ["Red", "red", "fox", "the", "a", "éa", "É", "x y", "in", "spite", "of", "\x00", "\x1c"]
    rows = [(None, None), ("en", ""), ("en", " \t\n.,"), ("und", "red fox"), ("fr", "é" * 50 + " solo")]
    for i in range(300):
        text = "".join(r.choice(words) + r.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", " "]) for _ in range(r.randint(1, 60)))
        rows.append((r.choice(["en", "en", "en", "fr", None]), text + r.choice(["", " in spite of red fox", "in spite of"])))
    rows.append(("en", " ".join(r.choice(words) for _ in range(4000))))
    return rows


def test_equals_counting_all_phrases(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *x, 1) for i, x in enumerate(rows)], "doc_id long, lang string, text string, a int").repartition(3)
    # Blocks of one kilobyte cut the long text and part most others.
    for least, most, within, block in ((5, 2000, 100, 1000), (9, 7, 60, 1 << 20)):
        out = phrases.collocations(docs, least, most, within, block).collect()
        assert sorted(map(tuple, out)) == plain(rows, least, most, within)


def test_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "SIDE", 8)
    monkeypatch.setattr(phrases, "DENSE", 20)
    r = np.random.default_rng(1)
    left, right = (r.exponential(9, 5000).astype(np.int64) for _ in range(2))
    fresh = np.arange(5000) >= 40
    a, b, counts, place = phrases.count_pairs(left, right, fresh)
    assert (a[place] == left).all() and (b[place] == right).all()
    want = Counter(zip(left[fresh].tolist(), right[fresh].tolist()))
    assert {(x, y): n for x, y, n in zip(a.tolist(), b.tolist(), counts.tolist()) if n} == want
    assert len(set(zip(a.tolist(), b.tolist()))) == len(a)


def test_exact_with_large_counts(spark):
    # Made-up counts whose products pass 64 bits.
    a, l, r, n = 3_000_000_019, 4_000_000_007, 5_000_000_029, 9_000_000_000_000
    phrases_, totals = spark.createDataFrame([("en", 2, "p q", a, [l], [r], None)], "lang string, words int, phrase string, a long, l array<long>, r array<long>, longer long"), spark.createDataFrame([("en", n)], "lang string, n long")
    assert phrases.scored(phrases_, totals).first().score == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []

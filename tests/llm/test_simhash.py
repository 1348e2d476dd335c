import random

import xxhash

from sheetforge.llm.simhash import keep_first, near_duplicates


def plain_fingerprint(text):
    w = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(marks, most=3):
    """Smallest reachable id by comparing all pairs; ``marks`` holds id and fingerprint."""
    group = {}
    for i, _ in sorted(marks):
        if i in group:
            continue
        group[i], todo = i, [i]
        while todo:
            x = dict(marks)[todo.pop()]
            for j, y in marks:
                if j not in group and (x ^ y).bit_count() <= most:
                    group[j] = i
                    todo.append(j)
    return group


def made_up_texts(seed=3):
    r = random.Random(seed)
    words = lambda n: [r.choice("Alpha beta gamma DELTA epsilon zeta éta theta".split()) + str(r.randint(0, 99)) for _ in range(n)]
    texts = [None, "", " \t\n", "one", "One", "one two", "x y z", "a b c d"]
    for _ in range(12):
        w = words(300)
        texts.append(" ".join(w))
        for _ in range(8):
            v = list(w)
            v[r.randrange(300)] = "changed"
            w = v
            texts.append("\n".join(v))
    return texts


def test_fingerprints_and_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(7 * i % 1000, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    marks = [(7 * i % 1000, plain_fingerprint(t)) for i, t in enumerate(texts)]
    want = plain_groups(marks)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == dict(marks)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert 12 < len(set(want.values())) < len(texts) - 12
    kept = keep_first(docs)
    assert {r.doc_id for r in kept.collect()} == set(want.values()) and kept.columns == docs.columns


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (9, "a b c d e"), (None, "quite another text here")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in out) == [(0, 0), (0, 5), (5, 5), (5, 5), (9, 5)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

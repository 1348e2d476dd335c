import re

import pytest

from sheetforge.llm.mixing import mix, mix_plan


def plain_targets(sizes, weights, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while True:
        share = {s: left * w[s] / sum(w[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= above
        if not free:
            return target


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_targets_and_copies(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "source")
    extra = [(90_001, None, "tiny"), (90_002, "a b\x0bc", "tiny"), (90_003, "one two", None), (None, "three", None), (90_004, "", "void")]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    rows = docs.collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + size(r.text)
    want = plain_targets(sizes, [5, 2, 1])
    plan = mix_plan(docs, [5, 2, 1]).collect()
    assert len(plan) == len(rows)
    taken = {}
    texts = {r.doc_id: size(r.text) for r in rows}
    for r in plan:
        assert r.size == texts[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        rate = r.target / r.source_size if r.source_size else 0
        assert r.copies in (int(rate + 1e-9), int(rate + 1e-9) + 1) and r.taken == r.size * r.copies <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, n in taken.items():
        assert n == pytest.approx(want[source], rel=0.05, abs=3), source
    again = {(r.doc_id, r.taken) for r in mix_plan(docs.repartition(7), [5, 2, 1]).collect()}
    assert again == {(r.doc_id, r.taken) for r in plan}
    copies = {r.doc_id: r["count"] for r in mix(docs, [5, 2, 1]).groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in plan if r.copies}


def test_columns_with_names_used_inside(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x", 5, 9)], "doc_id long, text string, source string, _s string, _n int, copy int")
    out = mix(docs, [1]).collect()
    assert [r.asDict() for r in out] == [{"doc_id": 1, "text": "a b", "source": "s", "_s": "x", "_n": 5, "copy": 1}]


def test_empty_table(spark):
    assert mix_plan(spark.createDataFrame([], "doc_id long, text string, source string"), [1]).collect() == []

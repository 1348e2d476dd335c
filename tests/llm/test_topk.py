import math
import random

from sheetforge.llm.topk import top_k


def plain_top(rows, k, every):
    ok = [(i, [math.floor(float(x) * 1024) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, a in ok:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q)[:k]
            out |= {(q, n): (i, -s) for n, (s, i) in enumerate(scored, 1)}
    return out


def test_equals_a_full_sort(spark):
    r = random.Random(2)
    same = [r.uniform(-1, 1) for _ in range(6)]
    rows = [(i, same if i % 3 == 0 else [r.uniform(-1, 1) for _ in range(6)]) for i in range(900)]
    rows += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2100, [math.nan] * 6), (2101, [math.inf] * 6), (None, same), (2102, [1.0, 2.0]), (2200, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    rows = [(x.vec_id, x.embedding) for x in table.collect()]
    for block in (2048, 3):
        got = top_k(table.repartition(5), k=10, query_every=100, block=block).collect()
        assert {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in got} == plain_top(rows, 10, 100)


def test_few_candidates_huge_values_and_empty_tables(spark):
    rows = [(0, [2.0**20, 1.0]), (1, [2.0**20, 0.5]), (2, [-(2.0**20), 0.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in got} == plain_top(rows, 10, 100)
    assert top_k(spark.createDataFrame(rows[:1], "vec_id long, embedding array<float>")).collect() == []
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []

"""Station matching against brute-force scans of the master list."""

import random

import numpy as np
import pandas as pd

from sheetforge import runs
from sheetforge.functions import similarity
from sheetforge.functions.similarity import best_matches, lcs_length, near_matches, ratio
from sheetforge.operators import matching


def textbook_lcs(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            d[i + 1][j + 1] = d[i][j] + 1 if x == y else max(d[i][j + 1], d[i + 1][j])
    return d[-1][-1]


def test_lcs_agrees_with_textbook():
    rng = random.Random(7)
    for _ in range(500):
        a = "".join(rng.choice("ab cd") for _ in range(rng.randint(0, 40)))
        b = "".join(rng.choice("ab cd") for _ in range(rng.randint(0, 40)))
        assert lcs_length(a, b) == textbook_lcs(a, b)


def test_ratio_cases():
    assert ratio("abcd", "abxy") == 50.0
    assert ratio("ab", "ba") == 50.0
    assert ratio("abc", "xyz") == 0.0
    assert ratio("", "") == 0.0


def _norm(s):
    import re
    import unicodedata

    s = unicodedata.normalize("NFKD", s or "")
    s = "".join(c for c in s if not unicodedata.combining(c)).lower()
    return re.sub(r"[^a-z0-9]+", " ", s).strip()


def _ts(s):
    return " ".join(sorted(w for w in s.split(" ") if w))


def test_match_by_name_is_the_best_candidate(spark, small):
    i = runs.Inputs(spark, small)
    got = runs.match_by_name(spark, small).toPandas()
    master = i.master.select("row_idx", "station_name").toPandas()
    cands = {}
    for r in master.sort_values("row_idx").itertuples():
        ts = _ts(_norm(r.station_name))
        if ts and ts not in cands:
            cands[ts] = r.row_idx
    for r in got.itertuples():
        q = _ts(r.norm_name)
        best, best_row = -1.0, None
        for ts, row in cands.items():
            s = ratio(q, ts)
            if s > best or (s == best and row < best_row):
                best, best_row = s, row
        if best >= 50:
            assert r.master_row_idx == best_row, (r.norm_name, best, best_row, r.master_row_idx)
            assert abs(r.score - best) < 1e-9
        else:
            assert pd.isna(r.master_row_idx)


def _invented_names(rng, n):
    # Made-up station names with few common words, typos and some very long ones.
    words = ["station", "relais", "de", "nord", "ii"]
    syllables = ["ba", "ko", "ndi", "lu", "me", "za", "tou", "ri"]
    out = set()
    while len(out) < n:
        own = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.choice([1, 1, 1, 2, 20]))]
        out.add(" ".join(sorted([*own, *rng.sample(words, rng.randint(0, 2))])))
    return sorted(out)


def test_best_matches_compare_few_pairs_and_find_the_best(monkeypatch):
    rng = random.Random(5)
    names = _invented_names(rng, 4000)
    queries = [n[:4] + n[5:] for n in rng.sample(names, 60)] + ["xx", "é ba", "relais"]
    rows = list(range(len(names), 0, -1))
    compared, scores = [], similarity._scores
    monkeypatch.setattr(similarity, "_scores", lambda q, n, k: compared.append(len(n)) or scores(q, n, k))
    got, found = best_matches(np.array(queries, dtype=object), np.array(names, dtype=object), np.array(rows), 50.0)
    for q, score, row in zip(queries, got, found):
        best, at = max((ratio(q, n), -r) for n, r in zip(names, rows))
        assert (score, row) == ((best, -at) if best >= 50 else (-1, 0)), q
    assert sum(compared) < 0.1 * len(names) * len(queries)


def test_best_name_match_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(matching, "QUERY_BLOCK", 7)
    monkeypatch.setattr(matching, "CANDIDATE_BLOCK", 40)
    rng = random.Random(6)
    names = _invented_names(rng, 150)
    master = [(i, n, rng.choice(["CM", "SN", None])) for i, n in enumerate(names)]
    queries = [(n[:3] + n[4:], c) for _, n, c in rng.sample(master, 30)]
    m = spark.createDataFrame(master, "row_idx long, station_name string, country_code string")
    q = spark.createDataFrame(queries, "_ts string, country_code string")
    for within in ([], ["country_code"]):
        got = {tuple(r[k] for k in [*within, "_ts"]): (r.score, r.master_row_idx) for r in
               matching.best_name_match(q, m, within=within).collect() if not within or r.country_code}
        want = {}
        for text, c in queries:
            fits = [(ratio(text, _ts(n)), -i) for i, n, k in master if not within or (k and k == c)]
            if fits and max(fits)[0] >= 50:
                want[(c, text) if within else (text,)] = (max(fits)[0], -max(fits)[1])
        assert got == want


def test_match_by_code_first_row_with_country(spark, small):
    i = runs.Inputs(spark, small)
    got = runs.match_by_code(spark, small).toPandas()
    reg = i.register.select("file_id", "sheet_idx", "row_idx", "country_code").toPandas()
    master = i.master.select("row_idx", "station_code", "country_code").toPandas()
    master["d"] = master.station_code.fillna("").str.replace(r"[^0-9]", "", regex=True)
    j = got.merge(reg, on=["file_id", "sheet_idx", "row_idx"])
    for r in j.itertuples():
        cc = (r.country_code or "").strip().upper()
        m = master[master.d == r.norm_code]
        if cc:
            m = m[m.country_code.fillna("").str.upper() == cc]
        want = m.row_idx.min() if len(m) else None
        if want is None:
            assert pd.isna(r.master_row_idx)
        else:
            assert r.master_row_idx == want


def test_harmonize_keeps_every_row(spark, small):
    i = runs.Inputs(spark, small)
    rep = runs.harmonize_stations(spark, small)
    assert rep.count() == i.register.count()
    assert rep.select("file_id", "sheet_idx", "row_idx").distinct().count() == i.register.count()


def test_fuzzy_duplicate_master_names_brute_force(spark, small):
    i = runs.Inputs(spark, small)
    got = {(r.row_a, r.row_b) for r in runs.fuzzy_duplicate_master_names(spark, small).collect()}
    m = i.master.select("row_idx", "station_code", "country_code", "station_name").toPandas()
    m["ts"] = m.station_name.map(lambda s: _ts(_norm(s)))
    m = m[(m.country_code != "") & (m.ts != "")]
    want = set()
    recs = m.to_dict("records")
    for a in recs:
        for b in recs:
            if a["row_idx"] < b["row_idx"] and a["country_code"] == b["country_code"]:
                diff = a["station_code"] is None or b["station_code"] is None or a["station_code"] != b["station_code"]
                if diff and ratio(a["ts"], b["ts"]) >= 90:
                    want.add((a["row_idx"], b["row_idx"]))
    assert got == want


def test_names_two_characters_away_are_looked_up():
    rng = random.Random(3)
    names = ["".join(rng.choice("abcde ") for _ in range(rng.randint(5, 14))) for _ in range(400)]
    queries = []
    for name in names[:150]:
        i = rng.randrange(len(name) - 1)
        queries.append(rng.choice([name[:i] + name[i + 1:], name[:i] + "x" + name[i:], name[:i] + name[i + 1] + name[i] + name[i + 2:], name[:i] + "xyz"]))
    scores, rows = near_matches(np.array(queries, dtype=object), np.array(names, dtype=object), np.arange(400), 50.0)
    assert (scores >= 0).sum() > 50
    for query, score, row in zip(queries, scores, rows):
        every = [ratio(query, name) for name in names]
        best = every.index(max(every))
        near = len(query) >= 7 and (len(query) + len(names[best])) * (1 - every[best] / 100) < 2.5
        assert (score, row) == ((every[best], best) if near else (-1, 0))

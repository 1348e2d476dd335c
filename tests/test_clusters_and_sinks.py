"""Identity clusters against union-find; sinks and snapshots by round trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sheetforge import runs


def test_clusters_match_union_find(spark, small):
    got = runs.station_identity_clusters(spark, small).toPandas()
    codes = runs.normalize_codes(spark, small).toPandas()
    reg = runs.Inputs(spark, small).register.select(
        "file_id", "sheet_idx", "row_idx",
        runs.normalize_match_text(F.col("station_name")).alias("norm_name"),
    ).toPandas()
    df = codes.merge(reg, on=["file_id", "sheet_idx", "row_idx"])
    keys = [(r.file_id, r.sheet_idx, r.row_idx) for r in df.itertuples()]
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for r, k in zip(df.itertuples(), keys):
        for g in ([("c", r.norm_country, r.digits_code)] if r.digits_code else []) + (
            [("n", r.norm_country, r.norm_name)] if r.norm_name else []
        ):
            if g in groups:
                a, b = find(groups[g]), find(k)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                groups[g] = k
    members = {}
    for k in keys:
        members.setdefault(find(k), []).append(k)
    want = {}
    for root, ms in members.items():
        for k in ms:
            want[k] = (min(ms), len(ms))
    for r in got.itertuples():
        k = (r.file_id, r.sheet_idx, r.row_idx)
        assert want[k] == ((r.cluster_file_id, r.cluster_sheet_idx, r.cluster_row_idx), r.size)
    assert len(got) == len(keys)

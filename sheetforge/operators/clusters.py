"""Connected groups of register rows that denote the same station.

Rows are linked when they share a country and either a non-empty code or a
non-empty normalized name. Every row links only to the first row of each group
it belongs to, so a popular code or name costs one link per row, not a link
per pair. Links are followed until none is left, however long the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.operators.components import connected_components
from sheetforge.session import stored

ROW_KEY = ["file_id", "sheet_idx", "row_idx"]


def identity_clusters(keyed: DataFrame) -> DataFrame:
    """``file_id, sheet_idx, row_idx, cluster_file_id, cluster_sheet_idx, cluster_row_idx, size``.

    ``keyed`` holds the row key plus ``norm_country``, ``digits_code`` and
    ``norm_name``. The cluster is named by its smallest row key.
    """
    rows = stored(keyed.select(
        F.struct(*ROW_KEY).alias("node"),
        F.when(F.col("digits_code") != "", F.concat_ws("\u0001", F.lit("c"), "norm_country", "digits_code")).alias("g1"),
        F.when(F.col("norm_name") != "", F.concat_ws("\u0001", F.lit("n"), "norm_country", "norm_name")).alias("g2"),
    ), "register")
    member = rows.select("node", F.explode(F.array("g1", "g2")).alias("grp")).filter(F.col("grp").isNotNull())
    first = member.groupBy("grp").agg(F.min("node").alias("b"))
    found = connected_components(member.join(first, "grp").select(F.col("node").alias("a"), "b"))
    labels = rows.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    out = labels.join(sizes, "label")
    return out.select(
        *[F.col(f"node.{c}").alias(c) for c in ROW_KEY], *[F.col(f"label.{c}").alias(f"cluster_{c}") for c in ROW_KEY], "size"
    )

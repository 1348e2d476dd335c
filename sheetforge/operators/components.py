"""Connected components of a graph too large for one machine.

Every round each node joins the neighbour that comes first in an order drawn
anew for the round, and the graph shrinks to the groups so formed. A random
order removes a constant share of the nodes per round whatever the shape of
the graph, so even a chain of n nodes takes about log n rounds. The loop ends
when no edge is left; it has no other limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetforge.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Edges may repeat, in either direction. Edges with a null end and loops
    link nothing and are ignored.
    """
    links = edges.select("a", "b").filter("a <> b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(rounds))).alias("rank"), F.col(c).alias("node"))
        first = F.least(F.min(rank("b")), F.min(rank("a")))
        into = stored(links.groupBy("a").agg(first.alias("first")).select("a", F.col("first.node").alias("into")), "into")
        rounds.append(into)
        ends = links.join(into, "a").select(F.col("into").alias("x"), F.col("b").alias("a"))
        ends = ends.join(into, "a").select(F.col("x").alias("a"), F.col("into").alias("b"))
        links = stored(ends.filter("a <> b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = rounds.pop()
    while rounds:
        later = root.select(F.col("a").alias("into"), F.col("into").alias("root"))
        root = rounds.pop().join(later, "into", "left").select("a", F.coalesce("root", "into").alias("into"))
    root = stored(root, "roots")
    names = root.groupBy("into").agg(F.min("a").alias("component"))
    return root.join(names, "into").select(F.col("a").alias("node"), "component")

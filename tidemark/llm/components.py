"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    With ``larger`` only neighbours above the node move, else only those
    below it and the node itself.
    """
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    around = edges.unionByName(back) if larger else edges.unionByName(back).where("dst < src")
    lowest = around.groupBy("src").agg(F.min("dst").alias("low"))
    lowest = lowest.select("src", F.least("src", "low").alias("low"))
    moved = (around.join(lowest, "src").where("dst > src" if larger else "dst <> low")
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    if not larger:
        moved = moved.unionByName(lowest.select("src", F.col("low").alias("dst")))
    return moved.where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and the smallest node of its component, for every node with an edge.

    ``edges`` has long columns src and dst. Rounds of star contractions run
    until every node points at its root; the number of rounds grows with the
    logarithm of the longest path. Every round starts from a written table.
    """
    edges, before = written(edges.where("src <> dst"), "links"), None
    while True:
        edges = written(_star(_star(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst") % (1 << 40))).first()
        if state == before or not state[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = state

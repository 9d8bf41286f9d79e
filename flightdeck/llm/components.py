"""Connected components of a graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of the node and its neighbours."""
    around = edges.select(F.col("big").alias("node"), F.col("small").alias("next")).unionByName(
        edges.select(F.col("small").alias("node"), F.col("big").alias("next"))
    )
    least = around.groupBy("node").agg(F.least(F.min("next"), "node").alias("least"))
    return around.where("next > node").join(least, "node").select(F.col("next").alias("big"), F.col("least").alias("small"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of these."""
    least = edges.groupBy("big").agg(F.min("small").alias("least"))
    moved = edges.join(least, "big").where("small > least").select(F.col("small").alias("big"), F.col("least").alias("small"))
    return moved.unionByName(least.select("big", F.col("least").alias("small"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the edges ``(a, b)`` with the least node reachable from each, as ``(node, component)``.

    Both steps keep the components and only ever move edges to smaller nodes, so the
    graph ends as one star per component. The edges and each round are written to the shared folder.
    Edges from a node to itself or to null are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).where("a <> b").distinct()
    edges = staged(edges, "components")
    state = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
    stars = edges.select(F.col("big").alias("node"), F.col("small").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())

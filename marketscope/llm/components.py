"""Connected components of an edge table, by repeated shuffles instead of one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.session import store


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point every node at the least node around it: its larger neighbours, or itself and the smaller."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    found = around.join(least, "a")
    if both_ways:
        return found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return found.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest reachable node) for all nodes of edges (a, b) of longs.

    Alternates between linking each node's larger neighbours and its smaller ones to the least node
    around it, until all edges lead straight to their component's least node. Self-loops, repeated
    edges and edges with a NULL end are ignored.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = store(edges.distinct(), "edges")
    before = None
    while True:
        larger = _stars(edges, both_ways=True).where("a != b").distinct()
        edges = store(_stars(larger, both_ways=False).where("a != b").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` edges -> ``(node, component)``, the component being its
    smallest node. Nodes without an edge to another node are left out.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Both
    are a partial ``min`` and an equi join, so a node with millions of edges
    never has its neighbours gathered. Null ends and loops are ignored.
    """
    current = (edges.where("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen = state
        current = _smaller(_larger(current)).checkpoint()


def _larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    handed = edges.join(least, "a").where("b <> least").select("b", "least")
    return least.union(handed).toDF("a", "b").distinct()

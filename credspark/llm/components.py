"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.session import store


def _linked_to_least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Every edge with the least of its ``node`` and that node's ``other`` ends."""
    least = edges.groupBy(node).agg(F.min(other).alias("_least"))
    return edges.join(least, node).withColumn("_least", F.least("_least", node))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the least node reached.

    In turns, larger neighbours and then smaller ones are hung onto the least neighbour, until
    every component is a star around its root. A node with very many edges costs one pass over
    them, and never a group in memory.
    """
    now = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct(),
                "edges", spread=False)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_linked_to_least(both, "a", "b").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())
        hung = _linked_to_least(larger, "a", "b")
        smaller = (hung.select(F.col("b").alias("a"), F.col("_least").alias("b"))
                   .unionByName(hung.select("a", F.col("_least").alias("b")))
                   .where("a <> b").distinct())
        after = store(smaller, "edges", spread=False)
        # A forest of stars is the only graph that no turn changes.
        same = after.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if same == now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        now = after

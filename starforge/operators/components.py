"""Connected components of a graph that is spread over the cluster.

Alternates two steps until nothing changes: every node points its larger
neighbours at its smallest neighbour, then every node points itself and its
smaller neighbours at the smallest of them. Each step turns the links into
stars around small nodes, so the number of rounds grows with the logarithm of
the number of nodes, and no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b) with a > b."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    hooked = both.join(least, "a")
    if larger:
        return hooked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    moved = hooked.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Links may be given in either direction, repeated, or from a node to
    itself; rows with a NULL end are ignored. Nodes are whole numbers.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = materialize(ordered), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        current = materialize(_hook(_hook(current, larger=True), larger=False))

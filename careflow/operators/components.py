"""Connected components of an undirected graph given as an edge table.

Alternating star contraction (Kiveris et al., "Connected Components in MapReduce and
Beyond"): every step re-points neighbours at the smallest node seen, so the number of
steps grows with the logarithm of the longest chain, and each step is one grouped
minimum and one join. Nothing is collected; each step's edges are written to the shared
folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.session import saved


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge between two different nodes.

    ``component`` is the smallest node reachable, itself included. Edges with a null end,
    loops and repeated edges change nothing; nodes without an edge to another node are
    left out.
    """
    a, b = F.col(left), F.col(right)
    now = saved(edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    while True:
        after = saved(_small_star(_large_star(now)), "edges")
        if _digest(after) == _digest(now):
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                after.select("v", "v").distinct())
        now = after


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node of its neighbourhood."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def _digest(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

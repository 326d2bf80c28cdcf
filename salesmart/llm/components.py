"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """(node, other, low): every directed edge with the lowest node around ``node``."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return both.join(low, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    return (_lowest_neighbour(edges).where("other > node")
            .select(F.col("other").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` hold a > b; each node hands its lower neighbours to the lowest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a")
    return (moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a != b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an edge (``a``, ``b``) to its component's lowest node.

    Returns (``node``, ``component``) for every node on an edge between two
    different nodes; edges with a null end are left out. Each round is two
    shuffles of the edges and ends in a checkpoint, so lineage stays short and a
    lost executor costs one round. Rounds grow with the logarithm of the longest
    path. A hub's edges meet it in a join, which adaptive execution can split.
    """
    current = (edges.where("a != b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    before = None
    for _ in range(MAX_ROUNDS):
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")

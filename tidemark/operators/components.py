"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Alternates large-star and small-star steps: each node links its neighbours
    to the least node it knows, which leaves one star per component after about
    log(n) rounds.  Every round is a grouped minimum and a join, whose hot keys
    Spark can split, and ends in a checkpoint.  Loops and repeated edges are fine.
    """
    edges = _saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    state = None
    while True:
        edges = _saved(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _saved(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least of its neighbours and itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least))

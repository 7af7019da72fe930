"""Connected components of an edge list that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import stored


def _hook(pairs: DataFrame, keep_smaller: bool) -> DataFrame:
    """Join the neighbours of each node to the smallest node among them and itself.

    ``pairs`` (a, b) lists for each ``a`` its neighbours. The smallest is found by an
    aggregate, stored, and joined back, so Spark can split a node with very
    many neighbours over several tasks.
    """
    least = stored(pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    joined = pairs.join(least, "a")
    if keep_smaller:
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (a, b) has one neighbour ``b`` at most, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until each component is a star around its smallest node:
    join larger neighbours to the smallest neighbour, then smaller ones. Both keep
    the components as they are and shrink every tree, in a number of passes that
    grows with the logarithm of the longest chain. Loops and repeated edges
    are harmless; nodes are non-null longs.
    """
    nodes = edges
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_hook(both, keep_smaller=False), "large")
        edges = stored(_hook(large, keep_smaller=True).where("a <> b").distinct(), "small")
    own = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return own.join(edges.select(F.col("a").alias("node"), "b"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))

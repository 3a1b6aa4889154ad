"""Connected components of a large graph, found by Spark in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.session import checkpoint_dir


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node among the neighbours and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _flatten(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(smallest)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) that is not the smallest of its component to the smallest.

    Returns (node, root).  The two steps alternate until no edge changes, which takes a number of rounds
    that grows with the logarithm of the longest path.  Every round is checkpointed to the shared
    checkpoint folder, so a lost executor costs no earlier round.  Hub nodes are reduced by partial
    aggregation; the joins leave their rows on the side that adaptive execution can split.
    """
    checkpoint_dir(edges.sparkSession)

    def summary(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = summary(edges)
    while before[0]:
        edges = _flatten(_towards_smallest(edges).distinct()).distinct().checkpoint()
        after = summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

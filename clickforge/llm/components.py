"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    The join has a second key, which says nothing new: so it gets its own exchange on both sides, not
    that of the aggregate, and Spark can split the links of a node with very many of them over tasks.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    out = edges.withColumn("h", F.xxhash64("a")).join(smallest.withColumn("h", F.xxhash64("a")), ["a", "h"])
    if larger_only:
        return out.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (out.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of the links (a, b); the root is its component's smallest.

    Every turn links nodes to smaller ones until only stars are left. All steps are
    aggregates and joins on the link table, which is checkpointed once a turn.
    """
    state = None
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _point_to_smallest(both, larger_only=True).distinct()
        edges = _point_to_smallest(edges, larger_only=False).distinct().checkpoint()
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.bit_xor(F.xxhash64("b", "a"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

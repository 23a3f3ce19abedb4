"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import materialize


def _state(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written edges, and their number with order-free checksums of both ends."""
    edges = materialize(edges)
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count("*"), digest).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (u, v); a component is named by its smallest node.

    Distributed union-find by alternating stars. A large star links each node's larger
    neighbours to the smallest node it knows (union); a small star does the same for the
    smaller neighbours and the node itself (path compression). Both only need the minimum
    per node, which partial aggregation finds before the shuffle, so a hub with most of all
    edges doesn't gather in one task. Rounds end when the edges stay the same; their number
    grows with the logarithm of the longest path. Each round is a written table.

    Edges with a null end and loops are ignored; repeated edges count once. No edges give
    an empty table.
    """
    stars = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    stars, before = _state(stars.distinct())
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        stars, after = _state(small.unionByName(least.select("u", F.col("least").alias("v"))).distinct())
        if after == before:
            break
        before = after
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

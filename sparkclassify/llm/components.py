"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """For each node, the lowest node among itself and its neighbours, beside every neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one lower neighbour or only higher ones; ``edges`` lead from ``a`` down to ``b``."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("low")),
                                          F.struct(F.col("b").alias("node"), F.col("b").alias("low")))).alias("end"))
    # A centre counts as its own lower neighbour, so any other one shows as a difference.
    return (ends.groupBy("end.node").agg(F.min("end.low").alias("least"), F.max("end.low").alias("most"))
            .where("least <> most").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node it reaches, for every node with a link.

    ``links`` has the columns ``a`` and ``b``; loops and nulls are ignored.  Links
    are rewired to ever lower nodes, first those to higher neighbours and then
    those to lower ones, until each component is a star around its lowest node.
    This takes about as many rounds as the logarithm of the longest path; a round's
    links are checkpointed, and no list of a node's neighbours is ever built.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    while not _all_stars(edges):
        higher = _lowest_neighbours(edges).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b")
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
        edges = (higher.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .union(lowest)).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())

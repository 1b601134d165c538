"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.context import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node around it."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return around.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    joined = links.join(least, "b")
    moved = joined.where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``links`` has number columns ``a`` < ``b``.  Two steps alternate: larger
    neighbours, then smaller ones, are hung on the smallest node in reach,
    until each component is a star around its smallest node.  The number of
    rounds grows with the logarithm of the longest chain.  Every round is one
    written table, so a lost executor repeats a round and not the whole run.
    """
    links = materialize(links.distinct())
    mark = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == mark or state[0] == 0:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        mark = state
        links = materialize(_hang_smaller(_hang_larger(links)))

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge to a smaller component number.

    ``edges`` has columns ``a`` and ``b``; the component is named after its
    smallest node, which has no row of its own.  Alternates between linking
    every node's larger neighbours, and then its smaller ones, to the smallest
    of them, until nothing changes.  The number of edges never grows, and the
    number of rounds grows with the logarithm of the graph's size.  Each round
    is checkpointed.
    """
    up, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(edges.where("a != b").select(up, low).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.union(least).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the smallest node it is linked with, over any path.

    Each round links every node to the smallest one around it, first its larger
    neighbours and then its smaller ones. Paths shorten at least by half in a
    few rounds, and each round only needs sums and joins by node. Links from a
    node to itself and null nodes are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-links")
    state = None
    while True:
        # Large star: the larger neighbours of a node move to its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node").union(
                edges.select("b", F.col("b").alias("root")).distinct())
        state = now

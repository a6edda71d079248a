"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, directly or not) of every linked node.

    Alternates two steps until every node points to a root: each node points its
    larger neighbours to its smallest one, then its smaller neighbours and itself. The
    number of rounds grows with the logarithm of the longest chain. Minima are summed up
    before the shuffle, and a node with very many links is a skewed join key that Spark splits.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    while True:
        edges = written(edges, "links")
        chained = edges.join(edges.select(F.col("node").alias("root")), "root", "left_semi").select("node")
        torn = edges.groupBy("node").count().where("count > 1").select("node")
        if chained.union(torn).isEmpty():
            return edges.union(edges.select("root", "root").distinct())
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(least.toDF("node", "root")).distinct()

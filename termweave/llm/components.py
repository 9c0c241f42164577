"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: (node, root).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step
    halves long paths at least, so the rounds grow with the logarithm of the
    longest one.  A root isn't listed as a node of its own."""
    links = stored(_larger_first(edges))
    while True:
        nodes = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = nodes.groupBy("a").agg(F.min("b").alias("least"))
        large = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        )
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
        new = stored(_larger_first(small.toDF("a", "b")))
        if _same(links, new):
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = new


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _same(one: DataFrame, other: DataFrame) -> bool:
    if one.count() != other.count():
        return False
    return one.exceptAll(other).isEmpty()

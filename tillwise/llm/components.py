"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs); the component is its smallest node.

    Edges are rewired in turns until nothing changes: every node points its larger
    neighbours at the smallest node around it, then its smaller ones. Trees get
    flat within a few turns. Each turn is written to the shared folder, and a
    node with very many neighbours is only ever a key to aggregate over.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a != b").distinct(), "edges")
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
                 .where("a != b").distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("top"))
        small = (large.join(smallest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("top").alias("b")), F.struct(F.col("b").alias("a"), F.col("top").alias("b"))))
            .alias("edge")).select("edge.*").where("a != b").distinct())
        new = stored(small, "edges")
        if _fingerprint(new) == _fingerprint(now):
            break
        now = new
    stars = now.groupBy("a").agg(F.min("b").alias("component"))
    return stars.select(F.col("a").alias("node"), "component").unionByName(
        stars.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

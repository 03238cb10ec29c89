"""Connected components of links between documents or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """`node, component` for every node that has a link; the smallest node names the component.

    `links` holds pairs `a, b` in any order; repeats and links of a node to itself do no harm.
    Each turn hangs all neighbours of a node on its smallest one, first those above it, then
    those below (large star, small star). Edges never multiply, all work is joins and aggregates,
    and the number of turns grows with the logarithm of the longest chain.
    """
    edges, before = stored(_falling(links), "links"), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        hung = _hung(both).where("other > a").select(F.col("other").alias("a"), F.col("lowest").alias("b"))
        below = _hung(_falling(hung))
        edges = stored(
            _falling(below.select("a", F.col("lowest").alias("b")).union(below.select("other", "lowest"))), "links"
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _falling(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _hung(edges: DataFrame) -> DataFrame:
    """`a, other, lowest`: each edge with the smallest node among `a` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest")).withColumn("lowest", F.least("a", "lowest"))
    return edges.withColumnRenamed("b", "other").join(lowest, "a")

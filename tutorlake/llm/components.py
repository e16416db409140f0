"""Connected components of a graph of links, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.cluster import kept


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches, as (node, root).

    Every round points the neighbours of a node to the smallest node among
    them, first the larger neighbours and then the smaller ones, until every
    node points to its root.  Only the number of links and a checksum of them
    reach the driver.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges, seen = kept(edges, "a"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, both.where("b > a"))
        edges = kept(_to_smallest(edges, edges), "a")


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each b of ``moved`` to the smallest of its a and that node's neighbours."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return linked.unionByName(own).where("a != b").distinct()

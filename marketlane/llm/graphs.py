"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.storage import stored


def _lower_ends(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (a, b); the root is the component's smallest node.

    Every round ties each node's larger neighbours, then its smaller ones, to the
    smallest node around. Rounds grow with the logarithm of a component's
    size, and each leaves its links on shared storage.
    """
    links, before = stored(_lower_ends(links), "links"), None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _lower_ends(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = stored(_lower_ends(smaller.select("b", F.col("least")).toDF("a", "b")
                                   .union(least.select("a", F.col("least").alias("b")))), "links")

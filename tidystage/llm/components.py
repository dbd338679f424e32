"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystage.session import packed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; the root is the smallest node reachable.

    ``links`` has the columns ``a`` and ``b``. Each round ties every node's greater neighbours, then its
    smaller ones, to the smallest node around it (large-star and small-star steps), until nothing
    changes. The number of rounds grows with the logarithm of the longest path. Few links take no shuffles.
    """
    def pair(u: str, v: str) -> Column:
        return F.struct(F.col(u).alias("u"), F.col(v).alias("v"))

    def tied(pairs: DataFrame) -> DataFrame:  # (u, v) with the smallest v of u, or u itself, as m
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    edges = packed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        both = edges.select(F.inline(F.array(pair("u", "v"), pair("v", "u"))))
        large = packed(tied(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = tied(large)
        edges = packed(small.select(F.inline(F.array(pair("u", "m"), pair("v", "m")))).where("u <> v").distinct())

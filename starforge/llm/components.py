"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import settle


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each node of ``links`` (columns ``a`` and ``b``) as ``node`` with its ``component``.

    The component is named by its smallest node. Links are rewired until every
    node points to it: each node hands its larger neighbours to its smallest one
    (large star), then its smaller ones (small star). That takes about as many
    rounds as the logarithm of the longest path, and no round makes more links
    than it had.
    """
    nodes = settle(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null"))
    links = nodes.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                              .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = settle(small.where("u != v").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    alone = nodes.select("u").union(nodes.select("v")).distinct().withColumnRenamed("u", "node")
    return (alone.join(links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("v")), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))

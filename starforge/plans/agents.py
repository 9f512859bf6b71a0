"""Browsers and their versions, read from the user agents of the play log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.relational import map_to_columns


def agent_products(agent: Column) -> Column:
    """The products that a user agent names, as a map from product to version.

    Quotes and remarks in parentheses do not count. A product is named as
    ``product/version``; of one that is named twice the first version holds.
    """
    named = F.split(F.regexp_replace(agent, r'"|\([^)]*\)', ""), r"\s+")
    pairs = F.transform(F.filter(named, lambda x: x.rlike(r"^[^/]+/.")),
                        lambda x: F.struct(F.substring_index(x, "/", 1).alias("product"),
                                           F.substr(x, F.instr(x, "/") + 1).alias("version")))
    products = F.transform(pairs, lambda x: x.product)
    first = F.filter(pairs, lambda x, i: F.array_position(products, F.get(products, i)) == i + 1)
    return F.map_from_entries(first)


def browser_versions(log: DataFrame, out: str, products: int = 20) -> DataFrame:
    """Events and listeners of each product and version that user agents name.

    The log has few different user agents, so it is first reduced to one row per agent
    and listener. ``{out}/agents`` gets a row per user agent, its events, and a column
    with the version of each of the most used ``products``.
    """
    spark = log.sparkSession
    used = (log.where(F.col("userAgent").isNotNull())
            .groupBy("userAgent", "userId").agg(F.count(F.lit(1)).alias("events")))
    used.write.mode("overwrite").parquet(f"{out}/uses")
    used = spark.read.parquet(f"{out}/uses")

    agents = (used.groupBy("userAgent").agg(F.sum("events").alias("events"))
              .withColumn("products", agent_products(F.col("userAgent"))))
    map_to_columns(agents, "products", products, "events").write.mode("overwrite").parquet(f"{out}/agents")

    listener = F.when(F.col("userId") != "", F.col("userId"))
    return (used.select(F.explode(agent_products(F.col("userAgent"))).alias("product", "version"), "events",
                        listener.alias("listener"))
            .groupBy("product", "version")
            .agg(F.sum("events").alias("events"), F.count_distinct("listener").alias("listeners")))

"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.sources.workspace import stored_table


def _nearest_to_min(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``low``, the smallest of u and all its neighbours."""
    lowest = links.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("low"))
    return links.join(lowest, F.col("u") == F.col("w")).select("u", "v", F.least("low", "u").alias("low"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for nodes that aren't the smallest.

    ``links`` has two node columns, ``a`` and ``b``; direction, repeated links and
    links to oneself don't matter.  Alternates large and small stars: each node
    hands its larger neighbours, then its smaller ones, to the smallest that it
    knows, until every component is one star.  The links of a round are written
    to the shared folder, so lineage stays short, and a much linked node is
    aggregated before it is joined.
    """
    ordered = lambda df: df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
    stars = stored_table(spark, "links", ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    before, now = None, state(stars)
    while now[0] and now != before:
        both_ways = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = ordered(_nearest_to_min(both_ways).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        small = _nearest_to_min(large)
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            small.select("u", F.col("low").alias("v")))
        stars = stored_table(spark, "links", ordered(small))
        before, now = now, state(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))

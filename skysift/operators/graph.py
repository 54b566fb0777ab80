"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.plans.common import materialize


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Links the neighbours `b` of each `a` to the smallest of them and `a`."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of `links` (columns a and b of one type).

    Alternates two steps: nodes link their larger neighbours to their smallest
    one, then their smaller neighbours and themselves to it. Both keep what is
    connected and pull components into stars, in few rounds even for long
    chains. Each round is written, so a lost executor costs one round. No
    node's neighbours are gathered in one place. Returns node, component;
    nodes without links and NULLs are absent.
    """
    spark = links.sparkSession
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = materialize(spark, links, "components"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, "b > a").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        small = _to_smallest(large, "b != least").union(least)
        links = materialize(spark, small.filter("a != b").distinct(), "components")

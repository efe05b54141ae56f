"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its larger neighbours
to the smallest node it knows, then its smaller ones. Both need one minimum for
each node and one join, so a node with very many links is not held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.session import cut_lineage


def _towards_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    large = (both.filter("other > node").join(least, "node")
             .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    return (large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of each node that has a link to another one.

    The first two columns of ``links`` are the ends of a link; direction, repeats
    and links of a node to itself do not matter. ``component`` is the smallest node
    that can be reached. An empty table gives an empty table.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    digest = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now, before = cut_lineage(now), None
    while (state := now.agg(*digest).first()) != before:
        before, now = state, cut_lineage(_towards_smallest(now))
    return now.toDF("node", "component")

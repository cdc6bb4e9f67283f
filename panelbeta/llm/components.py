"""Connected components of a link table, as a distributed job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeta.session import cut_lineage


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` has the columns ``a`` and ``b`` (long, never null); direction, repeats and
    self-links don't matter. Returns ``node`` and ``component``, one row per node with a
    link to another node; an empty link table gives an empty result.

    Each pass connects every node's neighbours to the smallest one (first the larger
    neighbours, then the smaller ones), so chains shorten geometrically and the links end
    as one star per component. Neighbourhoods are only ever aggregated, never collected.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a and b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())

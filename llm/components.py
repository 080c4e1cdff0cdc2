"""Connected components of a large graph by alternating star contractions.

Every step is a grouped minimum and a join, so no component ever meets in
one task, and chains shrink in about log(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it is linked with.

    Returns ``(node, component)``, one row per node that has a link to
    another. Repeated links, links to itself and links with a null end are
    allowed and change nothing. Each round is checkpointed.
    """
    edges = _ordered(links.select("a", "b"))
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _ordered(large)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
        edges = _ordered(small).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

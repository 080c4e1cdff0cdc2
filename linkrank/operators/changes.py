"""Merging the link change feed into the edge set.

For each (source, target) pair the latest valid change wins, by
``event_time`` with ties to the larger ``change_id``; ``add`` makes the pair
present and ``remove`` absent. The winner is a ``max`` over a struct, which
is associative and commutative: arrival order, micro-batch split and
re-delivered copies cannot change it, and a pair edited very often is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.quality import valid_changes


def latest_changes(changes: DataFrame) -> DataFrame:
    """Winning change per pair: ``src_id, dst_id, present, last_change_id,
    last_event_time`` from valid changes (``valid_changes`` columns)."""
    return (
        changes.groupBy("src_id", "dst_id")
        .agg(F.max(F.struct("event_time", "change_id", "is_add")).alias("w"))
        .select(
            "src_id",
            "dst_id",
            F.col("w.is_add").alias("present"),
            F.col("w.change_id").alias("last_change_id"),
            F.col("w.event_time").alias("last_event_time"),
        )
    )


def merge_winners(current: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two winner tables (same columns as ``latest_changes``)."""
    both = current.unionByName(update)
    return (
        both.groupBy("src_id", "dst_id")
        .agg(
            F.max(
                F.struct("last_event_time", "last_change_id", "present")
            ).alias("w")
        )
        .select(
            "src_id",
            "dst_id",
            F.col("w.present").alias("present"),
            F.col("w.last_change_id").alias("last_change_id"),
            F.col("w.last_event_time").alias("last_event_time"),
        )
    )


def base_pairs(web_links: DataFrame) -> DataFrame:
    """Distinct resolved (source, target) pairs of the crawl."""
    return web_links.where(F.col("dst_id").isNotNull()).select("src_id", "dst_id").distinct()


def upsert_link_changes(base: DataFrame, link_changes: DataFrame) -> DataFrame:
    """Pairs present after the merge: ``src_id, dst_id, source``.

    ``source`` is ``base`` for a pair no valid change touched and
    ``change`` otherwise. Re-applying the same feed gives the same table.
    """
    winners = latest_changes(valid_changes(link_changes))
    merged = base.select("src_id", "dst_id", F.lit(True).alias("in_base")).join(
        winners, ["src_id", "dst_id"], "full"
    )
    present = F.when(F.col("present").isNull(), F.col("in_base")).otherwise(F.col("present"))
    return merged.where(present).select(
        "src_id",
        "dst_id",
        F.when(F.col("last_change_id").isNull(), F.lit("base")).otherwise(F.lit("change")).alias(
            "source"
        ),
    )


def ignored_change_count(link_changes: DataFrame) -> int:
    """Number of distinct change records that no merge may apply."""
    distinct = link_changes.select("change_id").distinct().count()
    return distinct - valid_changes(link_changes).count()

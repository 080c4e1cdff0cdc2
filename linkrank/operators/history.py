"""Read the past from the change feed: when each link existed, and which stood at a moment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import next_in_group
from linkrank.operators.quality import valid_changes

_PAIR = ["src_id", "dst_id"]


def link_periods(link_changes: DataFrame) -> DataFrame:
    """Periods in which each link existed: ``src_id, dst_id, valid_from, valid_to``.

    An ``add`` starts a period unless the link is there, a ``remove`` ends it. Of
    changes to one pair at one time, that with the largest ``change_id`` counts.
    ``valid_from`` is null if the link is older than the feed, ``valid_to`` if it
    still exists. The order of arrival and repeated records don't matter. A pair that
    changes very often is spread over many tasks.
    """
    last = valid_changes(link_changes).groupBy(*_PAIR, "event_time").agg(F.max(F.struct("change_id", "is_add")).alias("last"))
    changes = last.select(*_PAIR, "event_time", "last.is_add")
    changes = next_in_group(changes, _PAIR, [F.desc("event_time")], "is_add", "before")
    turns = changes.where("before is null or before <> is_add")
    turns = next_in_group(turns, _PAIR, [F.asc("event_time")], "event_time", "next_time")
    return turns.where("is_add or before is null").select(
        *_PAIR, F.when(F.col("is_add"), F.col("event_time")).alias("valid_from"), F.when(F.col("is_add"), F.col("next_time")).otherwise(F.col("event_time")).alias("valid_to")
    )


def _before(column: str, moment: datetime):
    return F.col(column) < F.lit(moment.isoformat()).cast("timestamp")


def links_at(web_links: DataFrame, link_changes: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """The pairs linked at each moment: ``moment`` (its index), ``src``, ``dst``.

    A pair crawled before the moment is linked, unless the last valid change
    before it says otherwise; changes to other pairs can add them. ``moments``
    carry a time zone. All are read from one pass over each table.
    """
    crawled = web_links.where("dst_id is not null").groupBy(*_PAIR).agg(F.min("crawled_at").alias("crawled_at"))
    change = F.struct("event_time", "change_id", "is_add")
    changed = valid_changes(link_changes).groupBy(*_PAIR).agg(*(F.max(F.when(_before("event_time", m), change)).alias(f"last_{i}") for i, m in enumerate(moments)))
    pairs = crawled.join(changed, _PAIR, "full")
    linked = [F.when(F.coalesce(F.col(f"last_{i}.is_add"), _before("crawled_at", m)), F.lit(i)) for i, m in enumerate(moments)]
    return pairs.select(F.explode(F.array_compact(F.array(*linked))).alias("moment"), F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))

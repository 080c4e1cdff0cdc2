"""Running sums within groups of which one may hold a large part of all rows.

Rows are sorted by group and order across all tasks, so a large group spans
many of them. Sums add up task by task: each group has one short row for each
task that it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Sort rows over all tasks and keep each one's place as ``part, at``."""
    return rows.sort(*order).withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()


def running_sums(rows: DataFrame, group: str, sums: dict[str, Column]) -> DataFrame:
    """Add sums over a group's rows up to each one, itself included.

    ``rows`` are sorted by ``in_order``, first by ``group``, which is never null.
    """
    rows = rows.withColumns(sums)
    spans = Window.partitionBy(group)
    before = spans.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(*(F.sum(name).alias(name) for name in sums))
    earlier = parts.select(group, "part", F.count("*").over(spans).alias("_parts"), *(F.sum(name).over(before).alias(f"_{name}") for name in sums))
    # Only a task's first and last group can span several, so these rows are few.
    earlier = F.broadcast(earlier.where(F.col("_parts") > 1).drop("_parts"))
    so_far = Window.partitionBy(group, "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: F.sum(name).over(so_far) for name in sums}).join(earlier, [group, "part"], "left")
    return rows.withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}).drop(*(f"_{name}" for name in sums))

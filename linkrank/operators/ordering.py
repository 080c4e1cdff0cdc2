"""Orderings that stay distributed.

A window with no ``partitionBy`` moves every row into one task, and a window
partitioned by a hot key moves a third of the data into one task. These
helpers sort with a range-partitioned global sort (which splits a hot key
across tasks because the sort key continues past it) and number rows with a
per-partition count plus an offset table of one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def _materialize(df: DataFrame) -> DataFrame:
    from linkrank.sources.paths import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a global order.

    The sorted rows are stored once so that counting and numbering see the
    same partitions; only one count per partition reaches the offsets table.
    """
    cols = df.columns
    tagged = _materialize(
        df.sort(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_pid", (F.sum("_n").over(running) - F.col("_n")).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + local + 1).alias(name)
    )


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str = "next",
) -> DataFrame:
    """For each row, ``value`` of the following row of the same group.

    Equivalent to ``lead(value) over (partition by group order by order)``,
    but a group holding a large share of the rows is spread over many tasks:
    rows are numbered in one global order and joined to their successor on
    the (unique) position.
    """
    numbered = with_row_position(df, [*(F.col(g) for g in group), *order], "_row")
    following = numbered.select(
        (F.col("_row") - 1).alias("_row"),
        *(F.col(g).alias(f"_next_{g}") for g in group),
        F.col(value).alias(name),
    )
    same_group = None
    for g in group:
        cond = F.col(g).eqNullSafe(F.col(f"_next_{g}"))
        same_group = cond if same_group is None else same_group & cond
    joined = numbered.join(following, "_row", "left")
    return joined.select(
        *df.columns, F.when(same_group, F.col(name)).alias(name)
    )


def sort_by_text_key(state: DataFrame, key: str = "id") -> DataFrame:
    """State rows ordered by their key compared as text (0, 1, 10, 11, 2, ...),
    the order a shuffle on text keys delivers, with ``pos`` from 1."""
    return with_row_position(state, [F.col(key).cast("string")], "pos")


def best_rank_first(digits: int = 12) -> list[Column]:
    """Order of ``id, rank`` rows: highest rank first, ties by ``id``.

    Ranks tie when they agree in their first ``digits`` significant digits,
    so the order in which a sum was taken does not swap equal pages.
    """
    scale = F.pow(F.lit(10.0), digits - 1 - F.floor(F.log10("rank")))
    return [F.coalesce(F.rint(F.col("rank") * scale) / scale, F.lit(0.0)).desc(), F.col("id").asc()]


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """The first ``k`` rows in an order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its
    own best ``k`` and only those are merged.
    """
    best = df.orderBy(*order).limit(int(k))
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group and a hot group
    does not land whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= int(k))

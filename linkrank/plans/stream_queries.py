"""The change feed read as a stream, each query ``(spark, root)``.

Each query starts a streaming query over ``<root>/link_changes.parquet``
with its own checkpoint folder, runs it until the feed is consumed
(``availableNow``), and returns the table it maintains. Started again with
the same folders, a query continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes as change_ops
from linkrank.sources.paths import is_folder, new_job_folder
from linkrank.sources.tables import read_table
from linkrank.streaming import changes as streams

DAMPING = 0.85


def _feed(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream, whether its table is a folder of files or one file."""
    schema = read_table(spark, root, "link_changes").schema
    table = f"{root.rstrip('/')}/link_changes.parquet"
    if is_folder(spark, table):
        return streams.read_change_stream(spark, table, schema, files_per_batch)
    return streams.read_change_stream(
        spark, root, schema, files_per_batch, file_glob="link_changes.parquet"
    )


def run_link_upsert(spark: SparkSession, root: str, work: str) -> None:
    query = streams.start_link_upsert(
        _feed(spark, root), f"{work}/pairs", f"{work}/checkpoint", f"{work}/sources"
    )
    query.awaitTermination()


def stream_link_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every (source, target) pair with a valid change."""
    work = new_job_folder(spark, "stream-upsert")
    run_link_upsert(spark, root, work)
    return streams.read_keyed_table(spark, f"{work}/pairs", ["src_id", "dst_id"])


def stream_indegree_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per target, the number of sources currently linking to it (pairs with
    a present winning change)."""
    work = new_job_folder(spark, "stream-indegree")
    run_link_upsert(spark, root, work)
    return streams.read_source_counts(spark, f"{work}/sources").select(
        "dst_id", F.col("sources").cast("bigint").alias("sources")
    )


def stream_hourly_link_changes(spark: SparkSession, root: str) -> DataFrame:
    """Adds and removes per event-time hour, counting changes that arrive at
    most two hours after their hour ends."""
    work = new_job_folder(spark, "stream-hourly")
    query = streams.start_hourly_counts(
        _feed(spark, root), f"{work}/hours", f"{work}/checkpoint", f"{work}/emitted"
    )
    query.awaitTermination()
    return streams.read_hourly_counts(spark, f"{work}/hours").select(
        "window_start", F.col("adds").cast("bigint"), F.col("removes").cast("bigint")
    )


def stream_rank_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ranks kept current while the change feed streams in: after each
    micro-batch the crawl's pairs merged with every change so far are
    re-ranked to their fixed point from the previous ranks. Returns
    ``node_id, rank`` after the last batch."""
    work = new_job_folder(spark, "stream-rank")
    base = change_ops.base_pairs(read_table(spark, root, "web_links"))
    pages = read_table(spark, root, "web_nodes").select(F.col("node_id").alias("id"))
    streams.start_rank_refresh(_feed(spark, root), base, pages, work, DAMPING).awaitTermination()
    return streams.read_latest_ranks(spark, work).select(F.col("id").alias("node_id"), "rank")

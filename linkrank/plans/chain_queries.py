"""The chain programs over the crawled pages, each ``(spark, root)``.

The ``N`` pages, numbered 1..N in ``node_id`` order, are laid out as chains
of ``k``: vertex ``i`` links to ``i + 1`` and the last vertex of a chain links
to the sink, vertex 0. Only the number of pages plays a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import flow, graphs
from linkrank.plans import jobs
from linkrank.sources import state_text as text
from linkrank.sources.paths import new_job_folder
from linkrank.sources.tables import read_table


def _page_count(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "web_nodes").count()


def chain_edges(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    return graphs.chain_edges(spark, _page_count(spark, root), k)


def chain_state(spark: SparkSession, root: str, k: int = 300) -> DataFrame:
    return graphs.chain_state(spark, _page_count(spark, root), k)


def chain_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Chains of 100, ten rounds, ids up to 1000 written as tuple lines."""
    return jobs.chain_rank_job(
        spark, _page_count(spark, root), new_job_folder(spark, "chain-rank"), k=100, iterations=10
    )


def construct_chain_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Starting state of chains of 1000 written as state text."""
    return jobs.construct_chain_state_job(
        spark, _page_count(spark, root), new_job_folder(spark, "chain-state"), k=1000
    )


def write_rank_tuples(spark: SparkSession, root: str) -> DataFrame:
    """One round on chains of 100, every id written as ``(id,rank)``."""
    ranks = jobs.chain_ranks(spark, _page_count(spark, root), 100, 1)
    path = new_job_folder(spark, "rank-tuples")
    text.write_rank_tuples(ranks, path)
    back = spark.read.text(path).select(F.col("value").alias("line"))
    return back.select(
        F.regexp_extract("line", r"\A\(([0-9]+),", 1).cast("bigint").alias("id"), "line"
    )


def filter_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ranks after one round on chains of 100, ids up to 1000 (sink included)."""
    ranks = jobs.chain_ranks(spark, _page_count(spark, root), 100, 1)
    return flow.filter_ids(ranks, 1000)

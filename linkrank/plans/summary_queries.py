"""Approximate summaries of the link graph, each ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx
from linkrank.operators.ranking import build_rank_graph, final_ranks, rank_rounds
from linkrank.plans.link_queries import DAMPING, ROUNDS, crawl_graph
from linkrank.sources.tables import read_table

# Counters per task for heavy targets: the estimate error is at most E/2001,
# inside the 0.001 * E allowed, and 0.0095 * E separates targets with at
# least 1% of the links from those below 0.5%.
HEAVY_COUNTERS = 2000
HEAVY_SUPPORT = 0.0095


def approx_rank_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the normalised score ``rank * N`` over all vertices."""
    g = crawl_graph(spark, root)
    rg = build_rank_graph(g.edges, g.pages)
    ranks = final_ranks(rank_rounds(rg, ROUNDS, damping=DAMPING), rg)
    scores = ranks.select((F.col("rank") * F.lit(float(rg.vertex_count))).alias("score"))
    return approx.approx_quantiles(scores, "score").select("q", F.col("value").alias("score"))


def approx_distinct_source_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per target host, roughly how many distinct hosts link into its pages."""
    g = crawl_graph(spark, root)
    page_host = read_table(spark, root, "web_nodes").select("node_id", "host_id")
    pairs = (
        g.edges.join(page_host.select(F.col("node_id").alias("src"), F.col("host_id").alias("src_host")), "src")
        .join(page_host.select(F.col("node_id").alias("dst"), F.col("host_id").alias("host_id")), "dst")
    )
    return approx.approx_distinct_per_group(pairs, "host_id", "src_host").select(
        "host_id", F.col("estimate").cast("bigint").alias("source_hosts")
    )


def approx_top_indegree(spark: SparkSession, root: str) -> DataFrame:
    """Heavily linked targets and their link counts from one bounded pass."""
    edges = crawl_graph(spark, root).edges
    return approx.heavy_hitters(edges, "dst", HEAVY_SUPPORT, HEAVY_COUNTERS).select(
        F.col("key").alias("dst_id"), F.col("count").alias("in_links")
    )


def monte_carlo_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of ``G`` estimated from 16 random walks started at every vertex."""
    from linkrank.operators.montecarlo import monte_carlo_pagerank as walk_ranks

    g = crawl_graph(spark, root)
    return walk_ranks(g.edges, g.vertices, walks_per_vertex=16, damping=DAMPING).select(
        F.col("id").alias("node_id"), "rank"
    )


def link_spam_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every unreviewed page scored as spam or not by a model trained on the
    reviewed pages: ``node_id, spam_score, is_spam``."""
    from linkrank.operators import spam

    g = crawl_graph(spark, root)
    rg = build_rank_graph(g.edges, g.pages)
    ranks = final_ranks(rank_rounds(rg, ROUNDS, damping=DAMPING), rg)
    features = spam.page_features(g.edges, read_table(spark, root, "web_nodes"), ranks, rg.vertex_count)
    features = features.checkpoint()
    model = spam.fit_spam_model(features)
    return spam.score_pages(model, features.where(F.col("label").isNull()))

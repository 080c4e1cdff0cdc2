"""Structure, history and search queries over a crawl snapshot, each ``(spark, root)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import anchors, history, hubs, related, spread, structure
from linkrank.operators.trend import rank_side_by_side
from linkrank.plans.link_queries import DAMPING, ROUNDS, crawl_graph, link_ranks
from linkrank.sources.paths import new_job_folder
from linkrank.sources.tables import read_table

MONTH_STARTS = [datetime(2026, month, 1, tzinfo=timezone.utc) for month in (4, 5, 6, 7)]


def three_way_link_rings(spark: SparkSession, root: str) -> DataFrame:
    """On how many three-way link exchanges each page lies."""
    return structure.link_rings(crawl_graph(spark, root).edges).withColumnRenamed("id", "node_id")


def web_bow_tie(spark: SparkSession, root: str) -> DataFrame:
    """Each page's place in the web's bow tie: core, in, out, tendril or disconnected."""
    g = crawl_graph(spark, root)
    return structure.bow_tie(g.edges, g.pages).withColumnRenamed("id", "node_id")


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """For every page, the ten pages that the same pages link to most."""
    return related.related_pages(crawl_graph(spark, root).edges).withColumnRenamed("id", "node_id")


def hub_authority_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each page as a hub, which links to good pages, and as an authority."""
    g = crawl_graph(spark, root)
    return hubs.hub_authority_scores(g.edges, g.pages, ROUNDS).withColumnRenamed("id", "node_id")


def link_history_periods(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each link of the change feed existed."""
    return history.link_periods(read_table(spark, root, "link_changes"))


def monthly_rank_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each page's score at the start of four months, with the score one month before."""
    links = history.links_at(read_table(spark, root, "web_links"), read_table(spark, root, "link_changes"), MONTH_STARTS)
    links = links.withColumnRenamed("moment", "graph").checkpoint()
    seen = [F.when(F.col("first_seen") < F.lit(m.isoformat()).cast("timestamp"), F.lit(i)) for i, m in enumerate(MONTH_STARTS)]
    pages = read_table(spark, root, "web_nodes").select(F.explode(F.array_compact(F.array(*seen))).alias("graph"), F.col("node_id").alias("id"))
    ranks = rank_side_by_side(links, pages, len(MONTH_STARTS), ROUNDS, DAMPING)
    scores = ranks.select("graph", F.col("id").alias("node_id"), (F.col("rank") * F.col("size")).alias("score"))
    before = scores.select((F.col("graph") + 1).alias("graph"), "node_id", F.col("score").alias("previous_score"))
    date = F.element_at(F.array(*(F.lit(m.date()) for m in MONTH_STARTS)), (F.col("graph") + 1).cast("int"))
    return scores.join(before, ["graph", "node_id"], "left").select(date.alias("snapshot"), "node_id", "score", "previous_score")


def anchor_search_index(spark: SparkSession, root: str) -> DataFrame:
    """For each word, the pages that others link to with it, scored by those pages' ranks."""
    return anchors.build_anchor_index(read_table(spark, root, "web_links"), link_ranks(spark, root), new_job_folder(spark, "anchor-index"))


def template_spam_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every unreviewed page as spam by the reviewed pages around it in template links.

    Spam pages trade footer and sidebar links with one another, so verdicts spread along them.
    """
    reviews = read_table(spark, root, "page_reviews").select(F.col("node_id").alias("id"), F.col("verdict").alias("label"))
    pages = read_table(spark, root, "web_nodes").select(F.col("node_id").alias("id"), F.col("spam_label").alias("own"))
    labels = pages.join(reviews, "id", "left").select("id", F.coalesce("own", "label").alias("label")).checkpoint()
    links = read_table(spark, root, "footer_links").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    return spread.spam_verdicts(spread.spread_labels(links, labels).join(labels.select("id"), "id", "left_semi")).withColumnRenamed("id", "node_id")

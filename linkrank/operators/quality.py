"""Checks and clean-up of the raw crawl, change-feed and seed tables.

Everything here is a grouped aggregate or an equi-join. Re-delivered
records share a key and are identical, so de-duplication keeps any copy;
the hash aggregates behind it combine map-side, so a key delivered many
times collapses before the shuffle. Joins against the page table are
equi-joins on a unique key; a hub that receives a large share of all links
is a skewed key on the other side, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import MICROS_PER_DAY, hours_between, micros_between, utc_date
from linkrank.functions.urls import ascii_lower, canonical_url, is_rooted, normalized_host_name, resolve_href, trim_blanks, url_origin

VALID_OPS = ("add", "remove")


def once_per_link(web_links: DataFrame) -> DataFrame:
    """Crawl records once per ``link_id`` (copies are identical)."""
    return web_links.dropDuplicates(["link_id"])


def _first_reason(*pairs: tuple[F.Column, str]) -> F.Column:
    expr = None
    for cond, reason in pairs:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def crawl_records(web_links: DataFrame) -> DataFrame:
    """Clean edge rows for ranking: ``link_id, src_id, dst_id, crawled_at,
    ingested_at, crawl_day`` for records with a resolved target."""
    return (
        once_per_link(web_links.where(F.col("dst_id").isNotNull()))
        .select("link_id", "src_id", "dst_id", "crawled_at", "ingested_at")
        .withColumn("crawl_day", utc_date("crawled_at"))
    )


def unresolved_records(web_links: DataFrame) -> DataFrame:
    """Records kept out of the edge table because their target is unknown."""
    return once_per_link(web_links.where(F.col("dst_id").isNull())).select(
        "link_id",
        "src_id",
        "dst_id",
        "dst_url",
        "crawled_at",
        "ingested_at",
        utc_date("crawled_at").alias("crawl_day"),
        F.lit("unresolved_target").alias("reason"),
    )


def quarantine_links(web_links: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Records with a problem: ``link_id, src_id, dst_id, dst_url, reason``.

    The first reason that applies: ``unresolved_target`` (no ``dst_id``),
    ``unknown_source``, ``unknown_target`` (an id naming no page).
    """
    pages = web_nodes.select("node_id").distinct()
    links = once_per_link(web_links).select("link_id", "src_id", "dst_id", "dst_url")
    src_known = pages.select(F.col("node_id").alias("src_id"), F.lit(True).alias("src_known"))
    dst_known = pages.select(F.col("node_id").alias("dst_id"), F.lit(True).alias("dst_known"))
    checked = links.join(src_known, "src_id", "left").join(dst_known, "dst_id", "left")
    reason = _first_reason(
        (F.col("dst_id").isNull(), "unresolved_target"),
        (F.col("src_known").isNull(), "unknown_source"),
        (F.col("dst_known").isNull(), "unknown_target"),
    )
    return checked.select("link_id", "src_id", "dst_id", "dst_url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def dedupe_report(web_links: DataFrame) -> DataFrame:
    """``link_id, copies`` for every record delivered more than once."""
    return (
        web_links.groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def crawl_day_summary(web_links: DataFrame) -> DataFrame:
    """Per UTC crawl date: ``day, links, sources, unresolved, late``."""
    late = micros_between("ingested_at", "crawled_at") > F.lit(MICROS_PER_DAY)
    return (
        once_per_link(web_links)
        .groupBy(utc_date("crawled_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.countDistinct("src_id").alias("sources"),
            F.count_if(F.col("dst_id").isNull()).alias("unresolved"),
            F.count_if(late).alias("late"),
        )
    )


def late_link_arrivals(web_links: DataFrame, hours: float = 24.0) -> DataFrame:
    """Records that reached the table more than ``hours`` after the fetch."""
    delay = hours_between("ingested_at", "crawled_at")
    return (
        once_per_link(web_links)
        .select("link_id", "src_id", "dst_id", "crawled_at", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(hours)))
    )


def _page_urls(web_nodes: DataFrame) -> DataFrame:
    return web_nodes.select("node_id", canonical_url("url").alias("canonical_url"))


def _first_pages(pages: DataFrame) -> DataFrame:
    """``canonical_url, canonical_id``: the smallest ``node_id`` of each canonical URL."""
    return pages.groupBy("canonical_url").agg(F.min("node_id").alias("canonical_id"))


def canonical_pages(web_nodes: DataFrame) -> DataFrame:
    """``node_id, canonical_url, canonical_id``: the smallest ``node_id``
    among pages with the same canonical URL stands for all of them."""
    pages = _page_urls(web_nodes)
    return pages.join(_first_pages(pages), "canonical_url").select("node_id", "canonical_url", "canonical_id")


def link_target_urls(web_links: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """``link_id, dst_id, target_url``: the canonical URL that each crawl record's href names.

    Only hrefs that start at the root of their site are joined with the page they are on.
    """
    links = web_links.select("link_id", "src_id", "dst_id", "dst_url")
    rooted = F.coalesce(is_rooted("dst_url"), F.lit(False))
    sites = web_nodes.select(F.col("node_id").alias("src_id"), F.concat(url_origin("url"), F.lit("/")).alias("src_url"))
    complete = links.where(~rooted).withColumn("src_url", F.lit(None).cast("string"))
    hrefs = complete.unionByName(links.where(rooted).join(sites, "src_id", "left"))
    return hrefs.select("link_id", "dst_id", canonical_url(resolve_href("dst_url", "src_url")).alias("target_url"))


def resolve_link_targets(web_links: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """``link_id, dst_id, resolved_id, agrees``: each link's href resolved to
    a page, compared with the crawler's ``dst_id`` (both canonicalised).

    Copies of a record are dropped last, when its URLs are no longer needed.
    """
    by_url = _first_pages(_page_urls(web_nodes)).select(
        F.col("canonical_url").alias("target_url"), F.col("canonical_id").alias("resolved_id")
    )
    resolved = link_target_urls(web_links, web_nodes).join(by_url, "target_url", "left").select("link_id", "dst_id", "resolved_id")
    dst_canon = canonical_pages(web_nodes).select(F.col("node_id").alias("dst_id"), F.col("canonical_id").alias("dst_canon"))
    out = resolved.join(dst_canon, "dst_id", "left")
    agrees = F.when(
        F.col("resolved_id").isNull() & F.col("dst_canon").isNull(), F.lit(None).cast("boolean")
    ).otherwise(F.coalesce(F.col("resolved_id") == F.col("dst_canon"), F.lit(False)))
    return once_per_link(out.select("link_id", "dst_id", "resolved_id", agrees.alias("agrees")))


def normalize_hosts(hosts: DataFrame) -> DataFrame:
    """``host_id, norm_name, canonical_host_id`` (smallest id per normal name)."""
    named = hosts.select("host_id", normalized_host_name("host_name").alias("norm_name"))
    first = named.groupBy("norm_name").agg(F.min("host_id").alias("canonical_host_id"))
    return named.join(first, "norm_name").select("host_id", "norm_name", "canonical_host_id")


def normalized_topic(topic: str | F.Column = "topic") -> F.Column:
    return ascii_lower(trim_blanks(topic))


def validate_seeds(trust_seeds: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """``seed_id, topic_norm, status`` for every seed row.

    The first status that applies: ``bad_weight`` (NULL or <= 0),
    ``unknown_page``, ``duplicate`` (another row with a valid weight holds the
    same topic and page with a larger weight, or an equal weight and a smaller
    ``seed_id``), else ``ok``.
    """
    seeds = trust_seeds.select(
        "seed_id", normalized_topic("topic").alias("topic_norm"), "node_id", "weight"
    )
    good_weight = F.col("weight").isNotNull() & (F.col("weight") > 0)
    best = (
        seeds.where(good_weight)
        .groupBy("topic_norm", "node_id")
        .agg(F.max(F.struct("weight", (-F.col("seed_id")).alias("neg_id"))).alias("best"))
        .select("topic_norm", "node_id", (-F.col("best.neg_id")).alias("best_seed"))
    )
    pages = web_nodes.select("node_id", F.lit(True).alias("known")).distinct()
    checked = seeds.join(best, ["topic_norm", "node_id"], "left").join(pages, "node_id", "left")
    status = _first_reason(
        (~F.coalesce(good_weight, F.lit(False)), "bad_weight"),
        (F.col("known").isNull(), "unknown_page"),
        (F.col("best_seed") != F.col("seed_id"), "duplicate"),
    )
    return checked.select(
        "seed_id", "topic_norm", F.coalesce(status, F.lit("ok")).alias("status")
    )


def seed_distribution(trust_seeds: DataFrame, by_topic: bool = False) -> DataFrame:
    """Teleport distribution of a seeded ranking: ``[topic,] id, p``.

    Seeds with a NULL, zero or negative weight are ignored; a repeated
    (topic, page) keeps its largest weight; ``p`` is a page's summed weight
    over the topics (or within its topic) divided by the total.
    """
    seeds = (
        trust_seeds.where(F.col("weight").isNotNull() & (F.col("weight") > 0))
        .select(normalized_topic("topic").alias("topic"), "node_id", "weight")
        .groupBy("topic", "node_id")
        .agg(F.max("weight").alias("weight"))
    )
    keys = ["topic"] if by_topic else []
    per_page = seeds.groupBy(*keys, "node_id").agg(F.sum("weight").alias("w"))
    totals = per_page.groupBy(*keys).agg(F.sum("w").alias("total"))
    joined = per_page.join(totals, keys, "left") if keys else per_page.crossJoin(F.broadcast(totals))
    return joined.select(
        *keys, F.col("node_id").alias("id"), (F.col("w") / F.col("total")).alias("p")
    )


def valid_op(op: str | F.Column = "op") -> F.Column:
    return ascii_lower(trim_blanks(op))


def invalid_change_records(link_changes: DataFrame) -> DataFrame:
    """``change_id, op, reason`` for feed records no merge may apply:
    ``null_target`` first, then ``unknown_op``."""
    changes = link_changes.dropDuplicates(["change_id"])
    reason = _first_reason(
        (F.col("dst_id").isNull(), "null_target"),
        (F.col("op").isNull() | ~valid_op().isin(*VALID_OPS), "unknown_op"),
    )
    return changes.select("change_id", "op", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_changes(link_changes: DataFrame) -> DataFrame:
    """Applicable changes once per ``change_id``: ``change_id, src_id,
    dst_id, is_add, event_time``."""
    return (
        link_changes.where(F.col("dst_id").isNotNull() & valid_op().isin(*VALID_OPS))
        .dropDuplicates(["change_id"])
        .select(
            "change_id",
            "src_id",
            "dst_id",
            (valid_op() == "add").alias("is_add"),
            "event_time",
        )
    )

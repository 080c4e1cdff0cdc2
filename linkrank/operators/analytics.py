"""Reports over the link graph and its ranks.

Degree counts are grouped aggregates with map-side partial aggregation (a
hub target with a large share of all links is reduced per task before the
shuffle); distinct counts first reduce to distinct pairs. Top-k reports use
take-ordered plans or a per-group limit that Spark applies before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import best_rank_first, top_k, top_k_per_group


def degree_profile(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``node_id, out_links, in_links, out_targets, in_sources`` per vertex.

    Parallel edges each count in ``*_links``; ``*_targets``/``*_sources`` count
    distinct neighbours. A self-loop counts once each way.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("out_links"), F.count(F.lit(1)).alias("out_targets")
    )
    inn = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("in_sources")
    )
    zero = F.lit(0).cast("bigint")
    return (
        vertices.select("id")
        .join(out, "id", "left")
        .join(inn, "id", "left")
        .select(
            F.col("id").alias("node_id"),
            F.coalesce("out_links", zero).alias("out_links"),
            F.coalesce("in_links", zero).alias("in_links"),
            F.coalesce("out_targets", zero).alias("out_targets"),
            F.coalesce("in_sources", zero).alias("in_sources"),
        )
    )


def dangling_pages(edges: DataFrame, vertices: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Vertices without an out-edge: ``node_id, in_links, crawled``."""
    sources = edges.select(F.col("src").alias("id")).distinct()
    dangling = vertices.select("id").join(sources, "id", "left_anti")
    in_links = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    pages = web_nodes.select(F.col("node_id").alias("id"), F.lit(True).alias("crawled")).distinct()
    return (
        dangling.join(in_links, "id", "left")
        .join(pages, "id", "left")
        .select(
            F.col("id").alias("node_id"),
            F.coalesce("in_links", F.lit(0).cast("bigint")).alias("in_links"),
            F.coalesce("crawled", F.lit(False)).alias("crawled"),
        )
    )


def top_ranked_pages(ranks: DataFrame, web_nodes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks (ties by ``node_id``): ``pos, node_id, url, rank``."""
    best = top_k(ranks, k, best_rank_first())
    urls = web_nodes.select(F.col("node_id").alias("id"), "url")
    return best.join(urls, "id", "left").select(
        F.col("pos").cast("int").alias("pos"), F.col("id").alias("node_id"), "url", "rank"
    )


def top_pages_per_host(ranks: DataFrame, web_nodes: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` best pages per host: ``host_id, pos, node_id, rank``."""
    pages = web_nodes.select(F.col("node_id").alias("id"), "host_id").join(ranks, "id")
    best = top_k_per_group(pages, ["host_id"], k, best_rank_first())
    return best.select(
        "host_id", F.col("pos").cast("int").alias("pos"), F.col("id").alias("node_id"), "rank"
    )


def host_rank_rollup(ranks: DataFrame, web_nodes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Rank totals at levels ``host`` (per tld and host), ``tld`` and ``all``:
    ``level, tld, host_id, pages, rank_sum``.

    Pages are rolled up in one expand-and-aggregate pass; the ``all`` row
    also counts vertices that are not pages.
    """
    pages = (
        web_nodes.select(F.col("node_id").alias("id"), "host_id")
        .join(ranks, "id")
        .join(hosts.select("host_id", "tld"), "host_id", "left")
    )
    rolled = (
        pages.rollup("tld", "host_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("rank").alias("rank_sum"),
            F.grouping_id().alias("g"),
        )
        .where(F.col("g") < 3)
        .select(
            F.when(F.col("g") == 0, F.lit("host")).otherwise(F.lit("tld")).alias("level"),
            "tld",
            "host_id",
            "pages",
            "rank_sum",
        )
    )
    overall = ranks.agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("tld"),
        F.lit(None).cast("bigint").alias("host_id"),
        "pages",
        "rank_sum",
    )
    return rolled.unionByName(overall)


def host_graph(edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` host pairs over edges between pages of two
    different hosts."""
    page_host = web_nodes.select("node_id", "host_id")
    pairs = edges.select("src", "dst").distinct()
    with_src = pairs.join(
        page_host.select(F.col("node_id").alias("src"), F.col("host_id").alias("src_host")), "src"
    )
    both = with_src.join(
        page_host.select(F.col("node_id").alias("dst"), F.col("host_id").alias("dst_host")), "dst"
    )
    return (
        both.where(F.col("src_host") != F.col("dst_host"))
        .select(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"))
        .distinct()
    )


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Pairs ``a < b`` linking both ways: ``a, b, links_ab, links_ba``."""
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n")
    )
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("links_ab")
    )
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("links_ba")
    )
    return forward.join(backward, ["a", "b"])


def link_anomaly_report(edges: DataFrame) -> DataFrame:
    """Sources with self-links or repeated targets: ``src_id, self_links,
    repeated_targets, out_links``."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_src = pairs.groupBy("src").agg(
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(F.lit(0))).alias(
            "self_links"
        ),
        F.count_if(F.col("n") >= 2).alias("repeated_targets"),
        F.sum("n").alias("out_links"),
    )
    return per_src.where((F.col("self_links") > 0) | (F.col("repeated_targets") > 0)).select(
        F.col("src").alias("src_id"),
        F.col("self_links").cast("bigint").alias("self_links"),
        "repeated_targets",
        "out_links",
    )


def hub_inlink_share(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Targets with at least ``min_share`` of all edges: ``dst_id, in_links,
    share, sources``. The edge total is a one-row aggregate broadcast into
    the filter, so nothing returns to the driver."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_dst = pairs.groupBy("dst").agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("sources")
    )
    total = edges.agg(F.count(F.lit(1)).alias("e"))
    return (
        per_dst.crossJoin(F.broadcast(total))
        .where(F.col("in_links") >= F.lit(float(min_share)) * F.col("e"))
        .select(
            F.col("dst").alias("dst_id"),
            "in_links",
            (F.col("in_links") / F.col("e")).alias("share"),
            "sources",
        )
    )


def host_rank_concentration(ranks: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Per host: ``host_id, pages, rank_sum, top_rank, top_share``, where
    ``top_share`` is the share of the host's rank held by its best page.

    A host whose rank sits on one hub shows a share near 1. Both sums are
    one grouped aggregate with map-side partial results, so a host owning a
    large share of all pages is reduced per task before the shuffle.
    """
    pages = web_nodes.select(F.col("node_id").alias("id"), "host_id").join(ranks, "id")
    return (
        pages.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("rank").alias("rank_sum"),
            F.max("rank").alias("top_rank"),
        )
        .select(
            "host_id", "pages", "rank_sum", "top_rank",
            (F.col("top_rank") / F.col("rank_sum")).alias("top_share"),
        )
    )


def spam_rank_share(ranks: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Rank held per spam review label: ``spam_label, pages, rank_sum, mean_rank``."""
    pages = web_nodes.select(F.col("node_id").alias("id"), "spam_label").join(ranks, "id")
    return (
        pages.groupBy("spam_label")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"))
        .select(
            "spam_label", "pages", "rank_sum", (F.col("rank_sum") / F.col("pages")).alias("mean_rank")
        )
    )


def rank_invariants(ranks: DataFrame, nodes: DataFrame, damping: float = 0.85) -> DataFrame:
    """One row checking a finished run: ``vertices, dangling, rank_total,
    min_rank, floor, ok`` (``nodes`` carries ``id, outdeg``)."""
    from linkrank.functions.columns import teleport_share

    tele = teleport_share(damping)
    joined = ranks.join(nodes.select("id", "outdeg"), "id")
    stats = joined.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("outdeg") == 0).alias("dangling"),
        F.sum("rank").alias("rank_total"),
        F.min("rank").alias("min_rank"),
    )
    floor = F.lit(tele) / F.col("vertices")
    return stats.select(
        "vertices",
        "dangling",
        "rank_total",
        "min_rank",
        floor.alias("floor"),
        (
            (F.abs(F.col("rank_total") - 1) <= F.lit(1e-9))
            & (F.col("min_rank") >= floor * F.lit(1 - 1e-12))
        ).alias("ok"),
    )

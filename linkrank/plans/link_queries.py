"""Queries over a crawl snapshot: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the snapshot's tables as ``<name>.parquet``
(``web_links``, ``web_nodes``, ``hosts``, ``trust_seeds``,
``link_changes``, ``rank_state_lines``). Jobs that write output write it
to a new folder under the session's checkpoint folder and return what they
wrote.

The link graph ``G``: one edge per crawl record with a resolved target
(re-delivered records once), parallel links and self-loops included; the
vertices are all pages plus every edge endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import analytics, flow
from linkrank.operators.graphs import link_graph, raw_link_graph
from linkrank.operators.ranking import (
    build_rank_graph,
    final_ranks,
    pagerank as rank_edges,
    pagerank_snapshots as snapshots_of,
    rank_rounds,
    rank_to_fixed_point,
    ranks_after,
)
from linkrank.plans import jobs
from linkrank.sources.paths import new_job_folder
from linkrank.sources import state_text as text
from linkrank.sources.tables import read_table

ROUNDS = 10
DAMPING = 0.85


def crawl_graph(spark: SparkSession, root: str):
    """The link graph ``G`` of a snapshot."""
    return link_graph(read_table(spark, root, "web_links"), read_table(spark, root, "web_nodes"))


def link_ranks(spark: SparkSession, root: str, iterations: int = ROUNDS) -> DataFrame:
    """``id, rank`` of every vertex of ``G`` after ``iterations`` rounds."""
    g = crawl_graph(spark, root)
    rg = build_rank_graph(g.edges, g.pages)
    return ranks_after(rg, iterations, DAMPING)


def link_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: rank every page by ten rounds and write the ranks table
    ``node_id, rank``; resumable round by round."""
    return jobs.link_rank_job(crawl_graph(spark, root), new_job_folder(spark, "link-rank"), ROUNDS, DAMPING)


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """The rank operator on the link table as given: every row with both
    endpoints is an edge (repeats included); only endpoints are vertices."""
    g = raw_link_graph(read_table(spark, root, "web_links"))
    return rank_edges(g.edges, None, ROUNDS, DAMPING).select(
        F.col("id").alias("node_id"), "rank"
    )


def pagerank_step(spark: SparkSession, root: str) -> DataFrame:
    """One round of ``G`` from the saved warm rank vector: vertices without an
    accepted state line start at 0.0; other lines and the sink are ignored."""
    g = crawl_graph(spark, root)
    state, _ = text.accepted_state(read_table(spark, root, "rank_state_lines"), "keep_apart")
    rg = build_rank_graph(g.edges, g.pages)
    start = state.where(F.col("id") != 0).select("id", "rank")
    ranks = final_ranks(rank_rounds(rg, 1, damping=DAMPING, start=start), rg)
    return ranks.select(F.col("id").alias("node_id"), "rank")


def pagerank_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of ``G`` after rounds 1, 2, 3 and 10 of one run."""
    g = crawl_graph(spark, root)
    rg = build_rank_graph(g.edges, g.pages)
    return snapshots_of(rg, (1, 2, 3, 10), DAMPING).select(
        F.col("iteration").cast("int").alias("iteration"), F.col("id").alias("node_id"), "rank"
    )


def rank_change_rounds(spark: SparkSession, root: str) -> DataFrame:
    """How far each rank moves between round 3 and round 10."""
    snaps = pagerank_snapshots(spark, root)
    r3 = snaps.where("iteration = 3").select("node_id", F.col("rank").alias("rank3"))
    r10 = snaps.where("iteration = 10").select("node_id", F.col("rank").alias("rank10"))
    return r3.join(r10, "node_id").select(
        "node_id", "rank3", "rank10", (F.col("rank10") / F.col("rank3")).alias("ratio")
    )


# First round, step by step, in the sink form (id 0 collects dangling rank).


def _first_round_parts(spark: SparkSession, root: str):
    g = crawl_graph(spark, root)
    vertices = g.vertices
    n = vertices.count()
    routed = flow.route_dangling(vertices, g.edges)
    ranks = flow.uniform_ranks(vertices, n)
    return routed, ranks, n


def uniform_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Starting vector of ``G``: ``1/N`` per vertex plus the sink at 0.0."""
    g = crawl_graph(spark, root)
    return flow.uniform_ranks(g.vertices).select(F.col("id").alias("node_id"), "rank")


def route_dangling(spark: SparkSession, root: str) -> DataFrame:
    """Edges of ``G`` plus an edge to the sink from every vertex without one."""
    g = crawl_graph(spark, root)
    return flow.route_dangling(g.vertices, g.edges).select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id")
    )


def edge_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Rank carried by every routed edge in the first round."""
    routed, ranks, _ = _first_round_parts(spark, root)
    return flow.edge_contributions(routed, ranks)


def sum_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Rank received per target in the first round, the sink included."""
    routed, ranks, _ = _first_round_parts(spark, root)
    return flow.sum_inflow(flow.edge_contributions(routed, ranks))


def dangling_mass(spark: SparkSession, root: str) -> DataFrame:
    """The first round's dangling rank and its per-vertex share."""
    routed, ranks, n = _first_round_parts(spark, root)
    return flow.dangling_mass(flow.sum_inflow(flow.edge_contributions(routed, ranks)), n)


def damped_update(spark: SparkSession, root: str) -> DataFrame:
    """First-round rank of every target that received rank; the sink at 0."""
    routed, ranks, n = _first_round_parts(spark, root)
    inflow = flow.sum_inflow(flow.edge_contributions(routed, ranks))
    return flow.damped_update(inflow, flow.dangling_mass(inflow, n), n, DAMPING)


def fill_unreached(spark: SparkSession, root: str) -> DataFrame:
    """The complete first round: every vertex and the sink keep a row."""
    routed, ranks, n = _first_round_parts(spark, root)
    return flow.immediate_round(routed, ranks, n, DAMPING)


# Reports over G and its ranks.


def degree_profile(spark: SparkSession, root: str) -> DataFrame:
    g = crawl_graph(spark, root)
    return analytics.degree_profile(g.edges, g.vertices)


def dangling_pages(spark: SparkSession, root: str) -> DataFrame:
    g = crawl_graph(spark, root)
    return analytics.dangling_pages(g.edges, g.vertices, read_table(spark, root, "web_nodes"))


def top_ranked_pages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_ranked_pages(link_ranks(spark, root), read_table(spark, root, "web_nodes"))


def top_pages_per_host(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_pages_per_host(link_ranks(spark, root), read_table(spark, root, "web_nodes"))


def host_rank_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.host_rank_rollup(
        link_ranks(spark, root), read_table(spark, root, "web_nodes"), read_table(spark, root, "hosts")
    )


def host_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank hosts: a host links to another when any of its pages links to a
    page of the other (self pairs excluded); every host is a vertex."""
    g = crawl_graph(spark, root)
    hosts = read_table(spark, root, "hosts").select(F.col("host_id").alias("id"))
    edges = (
        analytics.host_graph(g.edges, read_table(spark, root, "web_nodes"))
        .join(hosts.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(hosts.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    return rank_edges(edges, hosts, ROUNDS, DAMPING).select(F.col("id").alias("host_id"), "rank")


def rank_with_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its URL, host name and rank, written as a table keyed
    by ``node_id``."""
    pages = read_table(spark, root, "web_nodes").select("node_id", "host_id", "url")
    hosts = read_table(spark, root, "hosts").select("host_id", "host_name")
    ranks = link_ranks(spark, root).select(F.col("id").alias("node_id"), "rank")
    out = (
        pages.join(hosts, "host_id", "left")
        .join(ranks, "node_id")
        .select("node_id", "url", "host_name", "rank")
    )
    path = new_job_folder(spark, "rank-with-urls")
    out.repartitionByRange("node_id").sortWithinPartitions("node_id").write.parquet(path)
    return spark.read.parquet(path)


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reciprocal_links(crawl_graph(spark, root).edges)


def link_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.link_anomaly_report(crawl_graph(spark, root).edges)


def hub_inlink_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hub_inlink_share(crawl_graph(spark, root).edges)


def host_rank_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How much of each host's rank its best page holds."""
    return analytics.host_rank_concentration(
        link_ranks(spark, root), read_table(spark, root, "web_nodes")
    )


def spam_rank_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.spam_rank_share(link_ranks(spark, root), read_table(spark, root, "web_nodes"))


def rank_invariants_check(spark: SparkSession, root: str) -> DataFrame:
    """Vertex count, dangling count, total and smallest rank of a finished run."""
    g = crawl_graph(spark, root)
    rg = build_rank_graph(g.edges, g.pages)
    ranks = final_ranks(rank_rounds(rg, ROUNDS, damping=DAMPING), rg)
    return analytics.rank_invariants(ranks, rg.nodes, DAMPING)


def write_rank_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of ``G`` after one round, written as TSV lines and read back."""
    path = new_job_folder(spark, "rank-tsv")
    text.write_rank_tsv(link_ranks(spark, root, 1), path)
    return text.read_rank_tsv(spark, path).select(F.col("id").alias("node_id"), "rank")


def pagerank_until_converged(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of ``G`` at the fixed point (within relative 1e-6)."""
    g = crawl_graph(spark, root)
    rg = build_rank_graph(g.edges, g.pages)
    ranks, _ = rank_to_fixed_point(rg, damping=DAMPING, tolerance=1e-6)
    return ranks.select(F.col("id").alias("node_id"), "rank")

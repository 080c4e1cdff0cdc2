"""Rank several graphs in one job, such as the states of one graph over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import check_damping, check_rounds, teleport_share
from linkrank.operators.ranking import along_links, build_rank_graph, checkpoint_store


def rank_side_by_side(edges: DataFrame, vertices: DataFrame, graphs: int, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank each of several graphs: ``graph, id, rank, size``.

    ``edges`` (``graph, src, dst``) and ``vertices`` (``graph, id``) name their graph
    by a number from 0 to ``graphs - 1``. Each is ranked as by ``pagerank``, with its own
    number of vertices, ``size``, and its own dangling rank. A vertex of
    one graph never meets its namesake in another.
    """
    d, iterations = check_damping(damping), check_rounds(iterations)
    within = lambda name: (F.col(name) * graphs + F.col("graph")).alias(name)
    laid_out = build_rank_graph(edges.select(within("src"), within("dst")), vertices.select(within("id")))
    nodes = laid_out.nodes.withColumn("graph", F.pmod("id", F.lit(graphs)))
    sizes = checkpoint_store(0, nodes.groupBy("graph").agg(F.count("*").alias("size")))
    nodes = nodes.join(F.broadcast(sizes), "graph")  # one row per graph
    state = checkpoint_store(0, nodes.withColumn("rank", 1.0 / F.col("size")))
    for round_no in range(1, iterations + 1):
        inflow = along_links(laid_out, state, F.col("rank") / F.col("outdeg")).agg(F.sum("sent").alias("inflow"))
        dangling = state.where("outdeg = 0").groupBy("graph").agg(F.sum("rank").alias("dangling"))
        received = F.coalesce("inflow", F.lit(0.0)) + F.coalesce("dangling", F.lit(0.0)) / F.col("size")
        updated = nodes.join(inflow, "id", "left").join(F.broadcast(dangling), "graph", "left")
        state = checkpoint_store(round_no, updated.select(*nodes.columns, (teleport_share(d) / F.col("size") + d * received).alias("rank")))
    return state.select("graph", ((F.col("id") - F.col("graph")) / graphs).cast("long").alias("id"), "rank", "size")

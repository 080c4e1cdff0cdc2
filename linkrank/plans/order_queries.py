"""Ranking graphs derived from the order tables, each ``(spark, root)``.

All three rank as the crawl's link graph does: start ``1/N``, ten rounds,
damping 0.85, dangling rank spread over all ``N`` vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graphs import order_chain_graph, part_sequence_graph, trade_graph
from linkrank.operators.ranking import pagerank
from linkrank.sources.tables import read_table

ROUNDS = 10
DAMPING = 0.85


def trade_supplier_rank(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers ranked in the graph where customers link to every supplier
    they bought from."""
    graph, suppliers = trade_graph(
        read_table(spark, root, "customer"),
        read_table(spark, root, "supplier"),
        read_table(spark, root, "orders"),
        read_table(spark, root, "lineitem"),
    )
    ranks = pagerank(graph.edges, graph.vertices, ROUNDS, DAMPING)
    return suppliers.join(ranks, "id").select("s_suppkey", "rank")


def order_chain_rank(spark: SparkSession, root: str) -> DataFrame:
    """Orders ranked where each order links to the customer's next order."""
    graph = order_chain_graph(read_table(spark, root, "orders"))
    ranks = pagerank(graph.edges, graph.vertices, ROUNDS, DAMPING)
    return ranks.select(F.col("id").alias("o_orderkey"), "rank")


def part_sequence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Parts ranked where each part links to the next part of the same order."""
    graph = part_sequence_graph(read_table(spark, root, "part"), read_table(spark, root, "lineitem"))
    ranks = pagerank(graph.edges, graph.vertices, ROUNDS, DAMPING)
    return ranks.select(F.col("id").alias("partkey"), "rank")

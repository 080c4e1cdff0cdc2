"""Graphs derived from the crawl and order tables.

Each builder returns plain DataFrames (``src, dst`` edges and ``id``
vertices) that the rank engine consumes. They are lazy plans over the
source tables, so only the columns they name are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import next_in_group, with_row_position


@dataclass(frozen=True)
class Graph:
    edges: DataFrame  # src, dst (one row per edge; parallel edges repeat)
    vertices: DataFrame  # id (every vertex, endpoints included)
    listed: DataFrame | None = None  # id (vertices that are known without reading the edges)

    @property
    def pages(self) -> DataFrame:
        """Vertices to add to the edges' endpoints, from the smallest source that has them all."""
        return self.vertices if self.listed is None else self.listed


def resolved_links(web_links: DataFrame) -> DataFrame:
    """Crawl records with a resolved target, one per ``link_id``.

    Re-delivered records repeat a ``link_id`` with an identical row, so any
    copy stands for all of them. The de-duplication is a hash aggregate with
    a map-side partial step, so a record delivered many times collapses
    before the shuffle.
    """
    return web_links.where(F.col("dst_id").isNotNull()).dropDuplicates(["link_id"])


def link_graph(web_links: DataFrame, web_nodes: DataFrame) -> Graph:
    """The crawl's link graph.

    Edges: crawl records with a resolved target, once per ``link_id``;
    parallel links and self-loops each count and ``rel`` is ignored.
    Vertices: every page plus every edge endpoint, even one that names no
    page.
    """
    links = resolved_links(web_links).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )
    pages = web_nodes.select(F.col("node_id").alias("id"))
    vertices = (
        pages.unionByName(links.select(F.col("src").alias("id")))
        .unionByName(links.select(F.col("dst").alias("id")))
        .distinct()
    )
    return Graph(links, vertices, pages)


def raw_link_graph(web_links: DataFrame) -> Graph:
    """Every link row with both endpoints as an edge, repeated rows included;
    only endpoints are vertices."""
    edges = web_links.where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull()).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )
    vertices = (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    return Graph(edges, vertices)


def reject_sink_id(df: DataFrame, column: str) -> DataFrame:
    """Fail the job when a real vertex uses id 0, which names the rank sink."""
    return df.withColumn(
        column,
        F.when(
            F.col(column) == 0,
            F.raise_error(F.lit("vertex id 0 is reserved for the rank sink")),
        ).otherwise(F.col(column)),
    )


def page_positions(web_nodes: DataFrame) -> DataFrame:
    """Number pages 1..N in ``node_id`` order: ``pos, node_id``."""
    return with_row_position(web_nodes.select("node_id"), [F.col("node_id")], "pos")


def _check_k(k: int) -> int:
    if int(k) != k or k < 1:
        raise ValueError(f"k must be a positive integer, got {k}")
    return int(k)


def chain_successor(i, k: int, n) -> F.Column:
    """Vertex ``i`` links to ``i + 1``, or to the sink 0 at a chain end or at N."""
    return F.when((i % F.lit(k) == 0) | (i == n), F.lit(0).cast("bigint")).otherwise(i + 1)


def chain_edges(spark: SparkSession, n: int, k: int) -> DataFrame:
    """``n`` vertices laid out as chains of ``k``: ``src, dst``.

    Vertex ``i`` links to ``i + 1``; the last vertex of each chain (``i``
    a multiple of ``k``, or ``i = n``) links to the sink 0. With ``n = k*k``
    this is ``k`` chains of ``k``. The vertices come from ``spark.range``,
    so no list of them passes through the driver.
    """
    k = _check_k(k)
    i = F.col("id")
    return spark.range(1, int(n) + 1).select(
        i.alias("src"), chain_successor(i, k, F.lit(int(n))).alias("dst")
    )


def chain_state(spark: SparkSession, n: int, k: int) -> DataFrame:
    """Starting rank state of the chain graph: ``id, next, rank``.

    Real ids ``1..n`` carry their successor and rank ``1/n``; the sink, id 0,
    has a NULL successor and rank 0.0.
    """
    k = _check_k(k)
    i = F.col("id")
    real = i > 0
    rank = F.lit(1.0 / n) if n else F.lit(0.0)
    return spark.range(0, int(n) + 1).select(
        i.alias("id"),
        F.when(real, chain_successor(i, k, F.lit(int(n)))).alias("next"),
        F.when(real, rank).otherwise(F.lit(0.0)).alias("rank"),
    )


def _customer_vertex(c: str):
    return F.col(c) * 2 + 1


def _supplier_vertex(c: str):
    return F.col(c) * 2 + 2


def trade_graph(
    customer: DataFrame, supplier: DataFrame, orders: DataFrame, lineitem: DataFrame
) -> tuple[Graph, DataFrame]:
    """Customers link to every supplier they bought from.

    Customer and supplier keys are separate vertex kinds, so they are mapped
    to disjoint ids: ``2*c + 1`` for customers and ``2*s + 2`` for suppliers.
    Returns the graph and ``s_suppkey, id`` for each supplier row.
    """
    pairs = (
        lineitem.where(F.col("l_orderkey").isNotNull() & F.col("l_suppkey").isNotNull())
        .select("l_orderkey", "l_suppkey")
        .join(
            orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey"),
            F.col("l_orderkey") == F.col("o_orderkey"),
        )
        .select(_customer_vertex("o_custkey").alias("src"), _supplier_vertex("l_suppkey").alias("dst"))
        .distinct()
    )
    suppliers = supplier.select("s_suppkey", _supplier_vertex("s_suppkey").alias("id"))
    vertices = (
        customer.select(_customer_vertex("c_custkey").alias("id"))
        .unionByName(suppliers.select("id"))
        .unionByName(pairs.select(F.col("src").alias("id")))
        .unionByName(pairs.select(F.col("dst").alias("id")))
        .distinct()
    )
    return Graph(pairs, vertices), suppliers


def order_chain_graph(orders: DataFrame) -> Graph:
    """Each order links to the same customer's next order by date, then key.

    Orders with a NULL customer get no edge; the last order of a customer
    is dangling. A customer with a very large share of all orders is spread
    over many tasks (see ``next_in_group``).
    """
    chained = next_in_group(
        orders.where(F.col("o_custkey").isNotNull()).select("o_custkey", "o_orderdate", "o_orderkey"),
        ["o_custkey"],
        [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey")],
        "o_orderkey",
        "dst",
    )
    edges = chained.where(F.col("dst").isNotNull()).select(
        F.col("o_orderkey").alias("src"), "dst"
    )
    return Graph(edges, orders.select(F.col("o_orderkey").alias("id")))


def part_sequence_graph(part: DataFrame, lineitem: DataFrame) -> Graph:
    """Each line's part links to the next line's part within an order.

    Lines are ordered by line number (NULL first), then part key; a pair of
    parts counts once and self-loops stay.
    """
    lines = lineitem.where(
        F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()
    ).select("l_orderkey", "l_linenumber", "l_partkey")
    chained = next_in_group(
        lines,
        ["l_orderkey"],
        [F.col("l_linenumber").asc_nulls_first(), F.col("l_partkey")],
        "l_partkey",
        "dst",
    )
    edges = (
        chained.where(F.col("dst").isNotNull())
        .select(F.col("l_partkey").alias("src"), "dst")
        .distinct()
    )
    vertices = (
        part.select(F.col("p_partkey").alias("id"))
        .unionByName(lines.select(F.col("l_partkey").alias("id")))
        .distinct()
    )
    return Graph(edges, vertices)

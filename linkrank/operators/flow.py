"""One immediate rank round, step by step, in the sink form.

In this form id 0 is a reserved *sink*: every vertex without an out-edge
gets an edge to it, so the rank of dangling vertices collects there and is
handed back to all vertices in the same round::

    m      = inflow of the sink (rank of dangling vertices)
    r'(v)  = (1 - d)/N + d * (inflow(v) + m/N)     for real v
    r'(0)  = 0

The steps compose into one lazy plan: contributions are an equi-join on the
source, inflow a grouped sum with map-side partial aggregation (the sink and
hub targets are hot keys), and the dangling mass a one-row aggregate that is
broadcast into the update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import check_damping, teleport_share
from linkrank.operators.graphs import reject_sink_id

SINK = 0


def uniform_ranks(vertices: DataFrame, n: int | None = None) -> DataFrame:
    """Starting vector ``id, rank``: ``1/N`` per vertex, plus ``(0, 0.0)``.

    ``vertices`` holds distinct ``id`` values; a real vertex 0 is an error.
    """
    v = reject_sink_id(vertices.select(F.col("id").cast("bigint").alias("id")), "id")
    n = v.count() if n is None else n
    real = v.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    sink = v.sparkSession.range(1).select(
        F.lit(SINK).cast("bigint").alias("id"), F.lit(0.0).alias("rank")
    )
    return real.unionByName(sink)


def route_dangling(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges ``src, dst`` plus ``(v, 0)`` for each vertex without an out-edge.

    Sources are de-duplicated (map-side) before the anti join, so a page with
    very many links is one row there. A real vertex 0 is an error.
    """
    v = reject_sink_id(vertices.select(F.col("id").cast("bigint").alias("id")), "id")
    sources = edges.select(F.col("src").alias("id")).distinct()
    dangling = v.join(sources, "id", "left_anti")
    return edges.select("src", "dst").unionByName(
        dangling.select(F.col("id").alias("src"), F.lit(SINK).cast("bigint").alias("dst"))
    )


def edge_contributions(routed: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per routed edge: ``id`` (its target) and ``contrib``, the
    source's rank divided by the source's routed out-degree."""
    outdeg = routed.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    shares = ranks.join(outdeg, ranks.id == outdeg.src).select(
        "src", (F.col("rank") / F.col("outdeg")).alias("contrib")
    )
    return routed.join(shares, "src").select(F.col("dst").alias("id"), "contrib")


def sum_inflow(contribs: DataFrame) -> DataFrame:
    """Rank received per target ``id, inflow``; targets without in-edges give no row."""
    return contribs.groupBy("id").agg(F.sum("contrib").alias("inflow"))


def dangling_mass(inflow: DataFrame, n: int) -> DataFrame:
    """One row ``mass, share``: the sink's inflow (0.0 if none) and ``mass / N``."""
    mass = inflow.where(F.col("id") == SINK).agg(
        F.coalesce(F.sum("inflow"), F.lit(0.0)).alias("mass")
    )
    return mass.select("mass", (F.col("mass") / F.lit(float(n))).alias("share"))


def damped_update(inflow: DataFrame, mass: DataFrame, n: int, damping: float = 0.85) -> DataFrame:
    """``id, rank`` for every id with inflow; the sink goes back to 0."""
    d = check_damping(damping)
    tele = teleport_share(d) / n
    return inflow.crossJoin(F.broadcast(mass.select("share"))).select(
        "id",
        F.when(F.col("id") == SINK, F.lit(0.0))
        .otherwise(F.lit(tele) + F.lit(d) * (F.col("inflow") + F.col("share")))
        .alias("rank"),
    )


def fill_unreached(
    ranks: DataFrame, updated: DataFrame, mass: DataFrame, n: int, damping: float = 0.85
) -> DataFrame:
    """Complete a round: every id of ``ranks`` (sink included) keeps a row;
    ids without inflow get ``(1-d)/N + d * m/N``, the sink 0.0."""
    d = check_damping(damping)
    tele = teleport_share(d) / n
    return (
        ranks.select("id")
        .join(updated, "id", "left")
        .crossJoin(F.broadcast(mass.select("share")))
        .select(
            "id",
            F.coalesce(
                F.col("rank"),
                F.when(F.col("id") == SINK, F.lit(0.0)).otherwise(
                    F.lit(tele) + F.lit(d) * F.col("share")
                ),
            ).alias("rank"),
        )
    )


def filter_ids(ranks: DataFrame, max_id: int = 1000) -> DataFrame:
    """Rows with ``id <= max_id``, sink included. Not a top-k."""
    return ranks.where(F.col("id") <= F.lit(int(max_id)))


def immediate_round(routed: DataFrame, ranks: DataFrame, n: int, damping: float = 0.85) -> DataFrame:
    """One immediate round from ``ranks`` (sink included) over routed edges."""
    inflow = sum_inflow(edge_contributions(routed, ranks))
    mass = dangling_mass(inflow, n)
    return fill_unreached(ranks, damped_update(inflow, mass, n, damping), mass, n, damping)

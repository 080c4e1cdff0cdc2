"""Deferred ranking over a saved rank state.

A state row is ``id, next, rank``: one successor per vertex. The sink, id 0,
is an ordinary vertex that links to every real vertex, so dangling rank
returns one round later::

    V     = real ids (not 0) appearing as id or next in the starting state
    r'(v) = t + d * (sum of r(u) over rows with next = v  +  r(0)/N)   for v in V
    r'(0) = t + d * (sum of r(u) over rows with next = 0)
    fold:   out(v) = r(v) + r(0)/N, the sink dropped

``t = (1-d)/N`` (``teleport="normalized"``) or ``t = 1-d``
(``"unnormalized"``, the form in which the teleport is not divided by N).
The sink also receives ``t`` and nothing is renormalised, so totals drift
from 1.

The step operators below spell out the scatter (``emit_messages``) and
gather (``attach_structure``) of a round. The iterated form does the same
arithmetic without materialising the sink's fan-out: the adjacency is kept
in a table bucketed on ``id``, the sink's share is a one-row broadcast, and
only the rank sent along successors is shuffled, with map-side partial sums
for hot successors such as the sink.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import check_damping, check_rounds, teleport_share
from linkrank.operators.ranking import Store, checkpoint_store
from linkrank.sources.paths import new_job_folder
from linkrank.sources.tables import write_bucketed

TELEPORTS = ("normalized", "unnormalized")


def state_vertices(state: DataFrame) -> DataFrame:
    """``V``: real ids (not 0) appearing as ``id`` or ``next`` of a state."""
    ids = state.select("id").unionByName(state.select(F.col("next").alias("id")))
    return ids.where(F.col("id").isNotNull() & (F.col("id") != 0)).distinct()


def sink_rank(state: DataFrame) -> DataFrame:
    """One row ``r0``: the sink's rank, 0.0 when the state has no sink row."""
    return state.where(F.col("id") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("r0"))


def spread_sink_mass(state: DataFrame, n: int | None = None) -> DataFrame:
    """Every real vertex's share of the sink's rank: ``id, contrib = r(0)/N``."""
    vertices = state_vertices(state)
    n = vertices.count() if n is None else n
    return vertices.crossJoin(F.broadcast(sink_rank(state))).select(
        "id", (F.col("r0") / F.lit(float(n))).alias("contrib")
    )


def emit_messages(state: DataFrame, n: int | None = None) -> DataFrame:
    """The scatter of one deferred round: ``id, kind, next, value``.

    ``structure`` repeats each state row, ``edge`` sends each row's rank to
    its successor (the sink row excluded), and ``sink`` gives every real
    vertex ``r(0)/N``.
    """
    vertices = state_vertices(state)
    n = vertices.count() if n is None else n
    structure = state.select(
        "id", F.lit("structure").alias("kind"), "next", F.col("rank").alias("value")
    )
    edge = state.where(F.col("next").isNotNull() & (F.col("id") != 0)).select(
        F.col("next").alias("id"),
        F.lit("edge").alias("kind"),
        F.lit(None).cast("bigint").alias("next"),
        F.col("rank").alias("value"),
    )
    sink = vertices.crossJoin(F.broadcast(sink_rank(state))).select(
        "id",
        F.lit("sink").alias("kind"),
        F.lit(None).cast("bigint").alias("next"),
        (F.col("r0") / F.lit(float(n))).alias("value"),
    )
    return structure.unionByName(edge).unionByName(sink)


def attach_structure(messages: DataFrame) -> DataFrame:
    """The gather: ``id, next, inflow`` per id with a structure or rank message.

    ``next`` comes from the id's structure row (NULL without one) and
    ``inflow`` sums its edge and sink messages (0.0 without any); the old
    rank is dropped.
    """
    is_structure = F.col("kind") == "structure"
    return messages.groupBy("id").agg(
        F.max(F.when(is_structure, F.col("next"))).alias("next"),
        F.coalesce(F.sum(F.when(~is_structure, F.col("value"))), F.lit(0.0)).alias("inflow"),
    )


def teleport_value(teleport: str, n: int, damping: float) -> float:
    tele = teleport_share(damping)
    if teleport == "normalized":
        return tele / n if n else 0.0
    if teleport == "unnormalized":
        return tele
    raise ValueError(f"teleport must be one of {TELEPORTS}, got {teleport!r}")


def deferred_step(
    state: DataFrame, damping: float = 0.85, teleport: str = "normalized", n: int | None = None
) -> DataFrame:
    """One deferred round ``id, next, rank``; adjacency is kept for the next round."""
    d = check_damping(damping)
    if n is None:
        n = state_vertices(state).count()
    t = teleport_value(teleport, n, d)
    gathered = attach_structure(emit_messages(state, n))
    return gathered.select(
        "id", "next", (F.lit(t) + F.lit(d) * F.col("inflow")).alias("rank")
    )


def fold_sink(state: DataFrame, vertices: DataFrame, n: int) -> DataFrame:
    """Finish a deferred run: ``id, rank = r(v) + r(0)/N`` for every ``v`` in
    ``vertices`` (0.0 where the state has no row); no sink row, no damping."""
    ranks = vertices.join(state.select("id", "rank"), "id", "left")
    return ranks.crossJoin(F.broadcast(sink_rank(state))).select(
        "id",
        (F.coalesce(F.col("rank"), F.lit(0.0)) + F.col("r0") / F.lit(float(n))).alias("rank"),
    )


def deferred_frame(state: DataFrame, partitions: int | None = None) -> tuple[DataFrame, int]:
    """The fixed row set of a deferred run: ``id, next`` for ``V`` plus the
    sink, bucketed on ``id``. Returns the table and ``N``."""
    spark = state.sparkSession
    vertices = state_vertices(state)
    sink_present = (
        state.where((F.col("id") == 0) | (F.col("next") == 0))
        .select(F.lit(0).cast("bigint").alias("id"))
        .limit(1)
    )
    ids = vertices.unionByName(sink_present)
    frame = checkpoint_store(0, ids.join(state.select("id", "next"), "id", "left"))
    P = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_bucketed(frame, new_job_folder(spark, "deferred-frame"), ["id"], P, "adjacency")
    n = table.where(F.col("id") != 0).count()
    return table, n


def deferred_rounds(
    state: DataFrame,
    iterations: int,
    *,
    damping: float = 0.85,
    teleport: str = "normalized",
    frame: DataFrame | None = None,
    n: int | None = None,
    store: Store = checkpoint_store,
    first_round: int = 1,
) -> Iterator[tuple[int, DataFrame]]:
    """Run deferred rounds from ``state``, yielding ``(round, state)``.

    ``frame`` and ``n`` fix ``V`` for the whole run; when resuming from a
    later state, pass those of the starting state (or let them be derived:
    every state of one run has the same ``V``).
    """
    d = check_damping(damping)
    iterations = check_rounds(iterations)
    if frame is None or n is None:
        frame, n = deferred_frame(state)
    t = teleport_value(teleport, n, d)
    current = state
    for round_no in range(first_round, first_round + iterations):
        sent = (
            current.where(F.col("next").isNotNull() & (F.col("id") != 0))
            .groupBy(F.col("next").alias("id"))
            .agg(F.sum("rank").alias("sent"))
        )
        share = sink_rank(current).select((F.col("r0") / F.lit(float(n))).alias("share"))
        inflow = F.coalesce(F.col("sent"), F.lit(0.0)) + F.when(
            F.col("id") != 0, F.col("share")
        ).otherwise(F.lit(0.0))
        nxt = (
            frame.join(sent, "id", "left")
            .crossJoin(F.broadcast(share))
            .select("id", "next", (F.lit(t) + F.lit(d) * inflow).alias("rank"))
        )
        current = store(round_no, nxt)
        yield round_no, current


def pagerank_deferred(
    state: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    teleport: str = "normalized",
) -> DataFrame:
    """The deferred program: ``iterations`` rounds, then the fold: ``id, rank``."""
    frame, n = deferred_frame(state)
    current = state
    for _, current in deferred_rounds(
        state, iterations, damping=damping, teleport=teleport, frame=frame, n=n
    ):
        pass
    vertices = frame.where(F.col("id") != 0).select("id")
    return fold_sink(current, vertices, n)

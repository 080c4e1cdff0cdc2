"""Damped random-surfer ranking (PageRank) as a Spark job.

The recurrence, for every vertex ``v`` of ``N``::

    m      = total rank of dangling vertices (no out-edge)
    r'(v)  = (1 - d) * p(v) + d * (sum over edges u->v of r(u) / outdeg(u) + m * p(v))

with ``p(v) = 1/N`` for plain PageRank and a seed distribution for the
personalised form. Parallel edges each count and self-loops are ordinary
edges. Ranks of all vertices sum to 1 when the start vector does.

How it runs at scale:

* The edge table is written once as a table bucketed on ``(src, salt)``, and
  the vertex table bucketed on ``id``. Every round joins them with the rank
  vector shuffled into the same buckets, so the edges are never shuffled
  again; only the O(N) rank vector moves. (A checkpoint would not do: with
  adaptive execution it reads back without its hash layout.)
* A source whose out-degree exceeds a bucket size ``B`` is split into
  ``ceil(outdeg / B)`` salts and its rank row is replicated once per salt, so
  a page with a third of all links is spread over many tasks. At most
  ``E / B`` sources can be that large, so the table of hot sources has a
  proven bound and is broadcast.
* Contributions are summed per target with partial (map-side) aggregation,
  which absorbs hub targets that receive a large share of all links.
* The dangling mass is a one-row aggregate, broadcast into the update.
* Each round's state is stored, which cuts the lineage: the plan of round
  ``T`` is as small as the plan of round 1, and a lost executor only
  recomputes one round.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linkrank.functions.columns import check_damping, check_rounds, teleport_share
from linkrank.operators.blocks import BlockGraph, lay_out_blocks, next_ranks, start_ranks, vertex_ranks
from linkrank.sources.paths import checkpoint_root, new_job_folder
from linkrank.sources.tables import write_bucketed

Store = Callable[[int, DataFrame], DataFrame]

ROUNDS_PER_JOB = 5


def checkpoint_store(round_no: int, df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame into the session's shared checkpoint folder,
    cutting its lineage; a lost executor recomputes at most one round."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_store(round_no: int, df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet in a new folder under the shared
    checkpoint folder and read it back (an alternative lineage cut whose
    files any later job can read)."""
    spark = df.sparkSession
    path = new_job_folder(spark, f"state-{round_no}")
    df.write.parquet(path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class RankGraph:
    """A directed graph laid out for repeated rank rounds.

    ``edges``: ``src, salt, dst``, in no order. ``degrees``: ``id, outdeg, fanout``, one
    row per vertex. ``links`` and ``nodes`` are the same rows hash-partitioned on
    ``(src, salt)`` and on ``id``; they are written when first used, since
    rounds over blocks have a layout of their own.
    """

    edges: DataFrame
    degrees: DataFrame
    vertex_count: int
    edge_count: int
    partitions: int
    work: str

    @property
    def spark(self):
        return self.degrees.sparkSession

    @cached_property
    def links(self) -> DataFrame:
        return write_bucketed(self.edges, f"{self.work}/links", ["src", "salt"], self.partitions, "links")

    @cached_property
    def nodes(self) -> DataFrame:
        return write_bucketed(self.degrees, f"{self.work}/nodes", ["id"], self.partitions, "nodes")


def build_rank_graph(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    *,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "id",
    partitions: int | None = None,
    bucket_edges: int | None = None,
    work_dir: str | None = None,
) -> RankGraph:
    """Lay out an edge table (and optional extra vertices) for ranking.

    Every edge row is one edge. The vertex set is the given vertices plus all
    edge endpoints. A NULL endpoint is an error. The bucketed tables are
    written under ``work_dir`` (default: a new folder under the session's
    checkpoint folder). ``partitions`` is their number of buckets, by default
    the session's ``spark.sql.shuffle.partitions``; at that number a round
    moves neither edges nor vertices. Set either so that a bucket of edges
    fits a task's memory.
    """
    checked_src = F.when(
        F.col(src).isNull() | F.col(dst).isNull(),
        F.raise_error(F.lit("edge with a NULL endpoint")),
    ).otherwise(F.col(src))
    e = edges.select(
        checked_src.cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")
    )

    e = checkpoint_store(0, e)  # read and cleaned once; all that follows uses this copy
    ends = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select(F.col(vertex).cast("bigint").alias("id")))
    ids = ends.where(F.col("id").isNotNull()).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    spark = edges.sparkSession
    work = (work_dir or new_job_folder(spark, "rank-graph")).rstrip("/")
    degrees = checkpoint_store(
        0,
        ids.join(outdeg, ids.id == outdeg.src, "left").select(
            "id", F.coalesce("outdeg", F.lit(0)).alias("outdeg")
        ),
    )
    totals = degrees.agg(F.count(F.lit(1)).alias("n"), F.sum("outdeg").alias("e")).first()
    n, e_count = int(totals["n"]), int(totals["e"] or 0)
    P = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))

    bucket = int(bucket_edges) if bucket_edges else max(256, math.ceil(e_count / (4 * P)))
    # Fewer than E / bucket sources can exceed the bucket, so this table is small.
    hot = degrees.where(F.col("outdeg") > bucket).select(
        F.col("id").alias("src"),
        F.ceil(F.col("outdeg") / F.lit(bucket)).cast("int").alias("fanout"),
    )
    salted = e.join(F.broadcast(hot), "src", "left").select(
        "src",
        F.when(F.col("fanout").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("dst"), F.col("fanout")).cast("int"))
        .alias("salt"),
        "dst",
    )
    degrees = degrees.join(F.broadcast(hot.withColumnRenamed("src", "id")), "id", "left").select(
        "id", "outdeg", F.coalesce("fanout", F.lit(1)).alias("fanout")
    )
    return RankGraph(salted, degrees, n, e_count, P, work)


def _frame(graph: RankGraph, teleport: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Vertex rows the update writes: nodes, crossed with the key groups if any."""
    if teleport is None:
        return graph.nodes
    groups = teleport.select(*keys).distinct() if keys else None
    base = graph.nodes.crossJoin(groups) if groups is not None else graph.nodes
    frame = base.join(teleport.select(*keys, "id", "p"), [*keys, "id"], "left").select(
        *keys, "id", "outdeg", "fanout", F.coalesce("p", F.lit(0.0)).alias("p")
    )
    folder = new_job_folder(graph.spark, "rank-frame")
    return write_bucketed(frame, folder, [*keys, "id"], graph.partitions, "frame")


def along_links(graph: RankGraph, state: DataFrame, value: Column, keys: Sequence[str] = ()) -> GroupedData:
    """Send ``value`` of each row of ``state`` over the out-links of its vertex.

    Returns what arrives, as ``sent``, grouped by ``keys..., id`` of the
    target. ``state`` has ``keys..., id, outdeg, fanout``.
    """
    senders = state.where(F.col("outdeg") > 0).select(
        *keys,
        F.col("id").alias("src"),
        value.alias("sent"),
        F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt"),
    )
    arriving = graph.links.join(senders.hint("shuffle_hash"), ["src", "salt"])
    return arriving.select(*keys, F.col("dst").alias("id"), "sent").groupBy(*keys, "id")


def rank_rounds(
    graph: RankGraph,
    iterations: int,
    *,
    damping: float = 0.85,
    start: DataFrame | None = None,
    teleport: DataFrame | None = None,
    keys: Sequence[str] = (),
    store: Store = checkpoint_store,
    first_round: int = 1,
) -> Iterator[tuple[int, DataFrame]]:
    """Run rank rounds, yielding ``(round, state)`` after each one.

    ``state`` has ``keys..., id, outdeg, fanout, [p,] rank`` and is stored.
    ``teleport`` (``keys..., id, p``) replaces the uniform ``1/N`` jump
    distribution; ``keys`` then run one ranking per key group in the same
    job. ``start`` (``keys..., id, rank``) is the vector before
    ``first_round``; missing vertices start at 0.0. Without it ranks start at
    ``1/N``, or at ``p`` when a teleport distribution is given.
    """
    d = check_damping(damping)
    iterations = check_rounds(iterations)
    keys = list(keys)
    n = graph.vertex_count
    if n == 0:
        return
    frame = _frame(graph, teleport, keys)
    if start is None:
        initial = F.col("p") if teleport is not None else F.lit(1.0 / n)
        state = frame.withColumn("rank", initial)
    else:
        state = frame.join(
            start.select(*keys, F.col("id").cast("bigint"), F.col("rank").cast("double")),
            [*keys, "id"],
            "left",
        ).withColumn("rank", F.coalesce("rank", F.lit(0.0)))
    state = store(first_round - 1, state)

    tele = teleport_share(d)
    for round_no in range(first_round, first_round + iterations):
        inflow = along_links(graph, state, F.col("rank") / F.col("outdeg"), keys).agg(F.sum("sent").alias("inflow"))
        updated = frame.join(inflow, [*keys, "id"], "left")
        inflow_c = F.coalesce("inflow", F.lit(0.0))
        mass = state.where(F.col("outdeg") == 0).groupBy(*keys).agg(F.sum("rank").alias("mass"))
        updated = _with_totals(updated, mass, keys)
        mass_c = F.coalesce("mass", F.lit(0.0))
        if teleport is None:
            rank: Column = F.lit(tele / n) + F.lit(d) * (inflow_c + mass_c / F.lit(float(n)))
        else:
            rank = F.lit(tele) * F.col("p") + F.lit(d) * (inflow_c + mass_c * F.col("p"))
        state = store(round_no, updated.select(*frame.columns, rank.alias("rank")))
        yield round_no, state


def _with_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one row of totals per key group (one row in all without keys)."""
    return df.join(totals, list(keys), "left") if keys else df.crossJoin(F.broadcast(totals))


def final_ranks(rounds: Iterator[tuple[int, DataFrame]], graph: RankGraph, keys=()) -> DataFrame:
    """Drain a round iterator and return ``keys..., id, rank`` of the last state."""
    state = None
    for _, state in rounds:
        pass
    if state is None:
        return uniform_vector(graph)
    return state.select(*keys, "id", "rank")


def _in_blocks(graph: RankGraph, store: Store) -> BlockGraph:
    return lay_out_blocks(
        graph.edges, graph.degrees, graph.vertex_count, graph.edge_count, graph.partitions,
        new_job_folder(graph.spark, "rank-blocks"), store,
    )


def ranks_after(graph: RankGraph, iterations: int, damping: float = 0.85, store: Store = table_store) -> DataFrame:
    """``id, rank`` after uniform rounds as in ``rank_rounds``, where only the last state is wanted.

    The rounds run over blocks of vertices, a few in each job.
    """
    d, iterations = check_damping(damping), check_rounds(iterations)
    if graph.vertex_count == 0 or iterations == 0:
        return uniform_vector(graph)
    laid_out = _in_blocks(graph, store)
    state = store(0, start_ranks(laid_out, d, None, None, ()))
    for round_no in range(1, iterations + 1):
        state = next_ranks(laid_out, state, d, 1.0 / graph.vertex_count, (), spread_dangling=True)
        if round_no % ROUNDS_PER_JOB == 0 or round_no == iterations:
            state = store(round_no, state)
    return store(iterations, vertex_ranks(laid_out, state, ()))


def uniform_vector(graph: RankGraph) -> DataFrame:
    n = graph.vertex_count
    return graph.degrees.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
    *,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "id",
    bucket_edges: int | None = None,
) -> DataFrame:
    """Rank every vertex of an edge table after ``iterations`` rounds.

    Returns ``id, rank``; an empty graph gives an empty result and zero
    rounds give the uniform vector.
    """
    check_damping(damping)
    check_rounds(iterations)
    graph = build_rank_graph(
        edges, vertices, src=src, dst=dst, vertex=vertex, bucket_edges=bucket_edges
    )
    return final_ranks(rank_rounds(graph, iterations, damping=damping), graph)


def pagerank_snapshots(
    graph: RankGraph, at: Sequence[int] = (1, 2, 3, 10), damping: float = 0.85
) -> DataFrame:
    """Ranks after chosen rounds of one run: ``iteration, id, rank``."""
    wanted = sorted(set(int(a) for a in at))
    if not wanted:
        raise ValueError("no round chosen")
    if wanted[0] < 0:
        raise ValueError("rounds must be >= 0")
    kept: list[DataFrame] = []
    if 0 in wanted:
        kept.append(uniform_vector(graph).select(F.lit(0).alias("iteration"), "id", "rank"))
    for round_no, state in rank_rounds(graph, wanted[-1], damping=damping):
        if round_no in wanted:
            kept.append(state.select(F.lit(round_no).alias("iteration"), "id", "rank"))
    out = kept[0]
    for df in kept[1:]:
        out = out.unionByName(df)
    return out


def rank_to_fixed_point(
    graph: RankGraph,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 1000,
    min_rounds: int = 10,
    check_every: int = 3,
    start: DataFrame | None = None,
    teleport: DataFrame | None = None,
    keys: Sequence[str] = (),
    store: Store = table_store,
) -> tuple[DataFrame, int]:
    """Iterate until every rank is within ``tolerance`` (relative) of the fixed point.

    Dangling rank is spread like the teleport, so it only scales the fixed
    point. The rounds therefore leave it out, which converges faster, and the
    result is scaled to sum 1 (per key group) at the end. They run over blocks of
    vertices (:mod:`linkrank.operators.blocks`), a few in each job.

    Once changes shrink evenly, most of what is left to go points the way of the last
    change. So a job may start with a stride: ranks move on by as much as that rate
    foretells. Where a stride brings no gain, as in graphs whose ranks swing to and fro,
    there are no further ones.

    The error shrinks at least by the factor ``d`` per round, so once that rate
    dominates, the distance to the fixed point is ``d / (1 - d)`` times the
    last change; iteration stops when that estimate, with a margin of 3,
    falls below the tolerance. The check (of one number per block) starts after ``min_rounds``; from the rate at which changes
    shrink it predicts the round the rule will hold and checks again just
    before it (``check_every`` rounds apart until a rate is known). Returns
    the ranks and the number of rounds run. Uniform ranks are compared in
    relative terms at any graph size; seeded ones are equal from an absolute
    difference of 1e-15 down. A run that has not converged after
    ``max_rounds`` raises ``RuntimeError``.
    """
    d = check_damping(damping)
    if d >= 1.0:
        raise ValueError("a fixed point needs damping below 1")
    stop_at = tolerance * (1.0 - d) / max(d, 1e-12) / 3.0
    # No uniform rank falls below its teleport share.
    floor = (1.0 - d) / max(1, graph.vertex_count) if teleport is None else 1e-15 * (1.0 - d) / tolerance
    if start is not None:
        start = _without_dangling_share(graph, start, d, keys)
    if graph.vertex_count == 0:
        return uniform_vector(graph), 0
    laid_out = _in_blocks(graph, store)
    state = store(0, start_ranks(laid_out, d, start, teleport, keys))
    rounds = 0
    next_check = min(max(2, min_rounds + 1), max_rounds)
    last_check: tuple[int, float] | None = None
    stride, strides_help, unstrided = 0.0, True, math.inf
    while rounds < max_rounds:
        # A few rounds make one job; only its last state is stored.
        together = min(next_check - rounds, ROUNDS_PER_JOB)
        strode = stride > 0.0 and together > 2  # plain rounds follow, whose changes tell the error
        for step in range(together):
            state = next_ranks(laid_out, state, d, floor, keys, stride if strode and step == 0 else 0.0)
        rounds += together
        state = store(rounds, state)
        now = state.agg(F.max("change").alias("change"), *(F.sum(c).alias(c) for c in ("total", "before", "earlier"))).first()
        change = float(now["change"] or 0.0)
        if strode:
            strides_help = change < unstrided * d**together
        stride = _stride(now["total"], now["before"], now["earlier"], d) if strides_help and not strode and rounds >= 2 * ROUNDS_PER_JOB else 0.0
        unstrided = change
        if rounds < next_check and (rounds <= min_rounds or change > stop_at):
            continue
        if change <= stop_at:
            return vertex_ranks(laid_out, state, keys), rounds
        if rounds == max_rounds:
            raise RuntimeError(f"ranks still change by {change:.3g} after {rounds} rounds")
        next_check = rounds + max(1, check_every)
        if last_check is not None and 0.0 < change < last_check[1]:
            # Changes shrink geometrically: skip checks until just
            # before the round where the rule is expected to hold.
            rate = (change / last_check[1]) ** (1.0 / (rounds - last_check[0]))
            if rate < 1.0:
                needed = math.log(stop_at / change) / math.log(rate)
                next_check = rounds + max(1, int(needed) - 1)
        next_check = min(next_check, max_rounds)
        last_check = (rounds, change)
    return uniform_vector(graph), 0


def _stride(total: float, before: float, earlier: float, damping: float) -> float:
    """How many times its last change the total rank still has to go, if changes go on shrinking as they do."""
    if min(abs(total - before), abs(before - earlier)) <= 1e-10 * total:
        return 0.0  # no more than rounding
    rate = min((total - before) / (before - earlier), damping)
    return rate / (1.0 - rate) if rate > 0.0 else 0.0


def _without_dangling_share(
    graph: RankGraph, start: DataFrame, damping: float, keys: Sequence[str]
) -> DataFrame:
    """Scale ranks to the size they have when dangling rank is not spread."""
    known = start.join(graph.degrees.select("id", "outdeg"), "id")
    dangling = F.sum(F.when(F.col("outdeg") == 0, F.col("rank")).otherwise(0.0))
    size = (1.0 - damping) * F.sum("rank") + damping * dangling
    factor = known.groupBy(*keys).agg(F.try_divide(F.lit(1.0 - damping), size).alias("factor"))
    return _with_totals(start, factor, keys).select(
        *keys, "id", (F.col("rank") * F.col("factor")).alias("rank")
    )

"""End-to-end jobs that read tables, rank and write their outputs.

Each job writes to a folder it is given and refuses to overwrite finished
output. Iterative jobs store every round under ``<out>/rounds`` and resume
from the newest complete round when started again with the same
arguments: a round is complete once its Spark job committed (the
``_SUCCESS`` marker); a partly written round is ignored and written again
into a fresh attempt folder, so nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import check_damping, check_rounds
from linkrank.operators import deferred as deferred_ops
from linkrank.operators.graphs import Graph, chain_edges, chain_state
from linkrank.operators.ranking import (
    build_rank_graph,
    checkpoint_store,
    rank_rounds,
)
from linkrank.sources.paths import is_complete, list_children
from linkrank.sources.state_text import (
    accepted_state,
    parse_state_lines,
    read_rank_tsv,
    read_rank_tuples,
    write_rank_tsv,
    write_rank_tuples,
    write_state_text,
)


class RoundFolders:
    """Per-round output folders ``<root>/round-NNNNN/attempt-<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _round_dir(self, round_no: int) -> str:
        return f"{self.root}/round-{round_no:05d}"

    def complete_attempt(self, round_no: int) -> str | None:
        base = self._round_dir(round_no)
        for name in reversed(list_children(self.spark, base)):
            if name.startswith("attempt-") and is_complete(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def newest_complete(self, last: int) -> int:
        """Highest round ``<= last`` with a complete folder (0 if none)."""
        done = [
            int(name.split("-")[1])
            for name in list_children(self.spark, self.root)
            if name.startswith("round-")
        ]
        for round_no in sorted((r for r in done if r <= last), reverse=True):
            if self.complete_attempt(round_no):
                return round_no
        return 0

    def new_attempt(self, round_no: int) -> str:
        return f"{self._round_dir(round_no)}/attempt-{uuid.uuid4().hex}"


def _finished(spark: SparkSession, path: str) -> bool:
    return is_complete(spark, path)


def _output_folder(spark: SparkSession, out_dir: str, name: str) -> str:
    """Where a job's output ``name`` stands, or is to be written.

    That is ``<out_dir>/<name>``. If a run stopped while it wrote there, the
    next one leaves the partial folder alone and writes to ``<name>-<id>``.
    """
    names = [n for n in list_children(spark, out_dir) if n == name or n.startswith(f"{name}-")]
    done = [n for n in names if is_complete(spark, f"{out_dir}/{n}")]
    if done:
        return f"{out_dir}/{done[0]}"
    return f"{out_dir}/{name}-{uuid.uuid4().hex}" if names else f"{out_dir}/{name}"


def link_rank_job(
    graph: Graph,
    out_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Rank every vertex of ``graph`` and write ``node_id, rank`` to
    ``<out_dir>/ranks``, a table range-partitioned and sorted by ``node_id``.

    Every round is written to ``<out_dir>/rounds``; a stopped run resumes
    from its last complete round.
    """
    check_damping(damping)
    iterations = check_rounds(iterations)
    spark = graph.edges.sparkSession
    out_dir = out_dir.rstrip("/")
    ranks_path = _output_folder(spark, out_dir, "ranks")
    if _finished(spark, ranks_path):
        return spark.read.parquet(ranks_path)
    folders = RoundFolders(spark, f"{out_dir}/rounds")
    done = folders.newest_complete(iterations)
    rg = build_rank_graph(graph.edges, graph.pages, work_dir=f"{out_dir}/graph-{uuid.uuid4().hex}")

    def store(round_no: int, df: DataFrame) -> DataFrame:
        if round_no <= done:
            return checkpoint_store(round_no, df)
        path = folders.new_attempt(round_no)
        df.write.parquet(path)
        return spark.read.parquet(path)

    if done:
        start = spark.read.parquet(folders.complete_attempt(done)).select("id", "rank")
        rounds = rank_rounds(rg, iterations - done, damping=damping, start=start, first_round=done + 1, store=store)
    else:
        rounds = rank_rounds(rg, iterations, damping=damping, store=store)
    for _ in rounds:
        pass
    last = folders.complete_attempt(iterations) if iterations else None
    final = (
        spark.read.parquet(last).select("id", "rank")
        if last
        else rg.nodes.select("id", F.lit(1.0 / max(rg.vertex_count, 1)).alias("rank"))
    )
    (
        final.select(F.col("id").alias("node_id"), "rank")
        .repartitionByRange("node_id")
        .sortWithinPartitions("node_id")
        .write.mode("errorifexists")
        .parquet(ranks_path)
    )
    return spark.read.parquet(ranks_path)


def chain_ranks(spark: SparkSession, n: int, k: int, iterations: int, damping: float = 0.85) -> DataFrame:
    """Ranks ``id, rank`` of the chain graph with ``n`` vertices after
    ``iterations`` immediate rounds, sink row ``(0, 0.0)`` included.

    Dangling vertices are exactly those linking to the sink, so the sink-free
    engine computes the same recurrence without the reserved vertex.
    """
    check_damping(damping)
    check_rounds(iterations)
    edges = chain_edges(spark, n, k).where(F.col("dst") != 0)
    rg = build_rank_graph(edges, spark.range(1, n + 1))
    state = None
    for _, state in rank_rounds(rg, iterations, damping=damping):
        pass
    real = (
        state.select("id", "rank")
        if state is not None
        else rg.nodes.select("id", F.lit(1.0 / max(n, 1)).alias("rank"))
    )
    sink = spark.range(1).select(F.lit(0).cast("bigint").alias("id"), F.lit(0.0).alias("rank"))
    return real.unionByName(sink)


def pagerank_chain(
    spark: SparkSession, k: int, iterations: int = 1, max_id: int = 1000, damping: float = 0.85
) -> DataFrame:
    """``k`` chains of ``k`` vertices ranked by ``iterations`` immediate rounds;
    rows ``id, rank`` with ``id <= max_id``, the sink ``(0, 0.0)`` included."""
    if int(k) != k or k < 1:
        raise ValueError(f"k must be a positive integer, got {k}")
    return chain_ranks(spark, int(k) * int(k), k, iterations, damping).where(
        F.col("id") <= int(max_id)
    )


def chain_rank_job(
    spark: SparkSession,
    n: int,
    out_dir: str,
    k: int = 100,
    iterations: int = 10,
    damping: float = 0.85,
    max_id: int = 1000,
) -> DataFrame:
    """The chain program: ``n`` vertices as chains of ``k``, ranked, ids up
    to ``max_id`` kept (sink included) and written as ``(id,rank)`` lines."""
    if int(k) != k or k < 1:
        raise ValueError(f"k must be a positive integer, got {k}")
    check_rounds(iterations)
    check_damping(damping)
    ranks = chain_ranks(spark, n, k, iterations, damping).where(F.col("id") <= int(max_id))
    write_rank_tuples(ranks.sort("id"), out_dir)
    return read_rank_tuples(spark, out_dir)


def construct_chain_state_job(spark: SparkSession, n: int, out_dir: str, k: int = 1000) -> DataFrame:
    """Starting state of ``n`` vertices as chains of ``k``, written as state
    text ordered by id as text; returns ``id, next, rank, line``."""
    state = chain_state(spark, n, k)
    written = write_state_text(state, out_dir, ordered=True)
    return state.join(written, "id")


def deferred_rank_job(
    lines: DataFrame,
    out_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
    teleport: str = "normalized",
    on_rejected: str = "fail",
) -> DataFrame:
    """Read a saved state (``line_id, shard, line`` rows), run deferred
    rounds, fold the sink in and write ``id<TAB>rank`` lines to
    ``<out_dir>/ranks``; returns ``id, rank``.

    A state with rejected lines fails naming one (``on_rejected="fail"``), or
    with ``"keep_apart"`` the rejected lines are written to
    ``<out_dir>/rejected`` and the accepted state is ranked.
    """
    spark = lines.sparkSession
    check_rounds(iterations)
    state, rejected = accepted_state(lines, on_rejected)
    out_dir = out_dir.rstrip("/")
    if on_rejected == "keep_apart":
        rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    ranks = deferred_ops.pagerank_deferred(state, iterations, damping, teleport)
    write_rank_tsv(ranks, f"{out_dir}/ranks")
    return read_rank_tsv(spark, f"{out_dir}/ranks")


def deferred_resume_job(
    lines: DataFrame,
    out_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
    teleport: str = "normalized",
    on_rejected: str = "fail",
) -> DataFrame:
    """``deferred_rank_job`` that writes the full state as state text after
    every round and resumes from the newest complete round."""
    spark = lines.sparkSession
    check_rounds(iterations)
    out_dir = out_dir.rstrip("/")
    ranks_path = _output_folder(spark, out_dir, "ranks")
    if _finished(spark, ranks_path):
        return read_rank_tsv(spark, ranks_path)
    state, rejected = accepted_state(lines, on_rejected)
    rejected_path = _output_folder(spark, out_dir, "rejected")
    if on_rejected == "keep_apart" and not _finished(spark, rejected_path):
        rejected.write.parquet(rejected_path)
    frame, n = deferred_ops.deferred_frame(state)
    folders = RoundFolders(spark, f"{out_dir}/rounds")
    done = folders.newest_complete(iterations)

    def read_state(path: str) -> DataFrame:
        lines = spark.read.text(path).withColumnRenamed("value", "line")
        # A round reads its state several times, and the text is parsed once.
        return checkpoint_store(0, parse_state_lines(lines).select("id", "next", "rank"))

    def store(round_no: int, df: DataFrame) -> DataFrame:
        path = folders.new_attempt(round_no)
        write_state_text(df, path)
        return read_state(path)

    start = read_state(folders.complete_attempt(done)) if done else state
    current = start
    for _, current in deferred_ops.deferred_rounds(
        start,
        iterations - done,
        damping=damping,
        teleport=teleport,
        frame=frame,
        n=n,
        store=store,
        first_round=done + 1,
    ):
        pass
    vertices = frame.where(F.col("id") != 0).select("id")
    write_rank_tsv(deferred_ops.fold_sink(current, vertices, n), ranks_path)
    return read_rank_tsv(spark, ranks_path)


__all__ = [
    "RoundFolders",
    "chain_rank_job",
    "chain_ranks",
    "pagerank_chain",
    "construct_chain_state_job",
    "deferred_rank_job",
    "deferred_resume_job",
    "link_rank_job",
]

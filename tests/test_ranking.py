import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.operators.graphs import chain_edges
from linkrank.operators.ranking import (
    build_rank_graph,
    final_ranks,
    pagerank,
    pagerank_snapshots,
    rank_rounds,
    rank_to_fixed_point,
    ranks_after,
    table_store,
)
from linkrank.plans.jobs import chain_ranks

# Ranks of the chain graph with k = 100 (10,000 vertices) after rounds 1, 2,
# 3 and 10, damping 0.85: (round, first id, last id, rank).
GOLDEN = [
    (1, 1, 1, 1.585e-5),
    (1, 2, 100, 1.0085e-4),
    (2, 1, 1, 1.5857225e-5),
    (2, 2, 2, 2.9329725e-5),
    (2, 3, 100, 1.0157972499999999e-4),
    (3, 1, 1, 1.5863427662499998e-5),
    (3, 2, 2, 2.93420689125e-5),
    (3, 3, 3, 4.07936939125e-5),
    (3, 4, 100, 1.0220619391249999e-4),
    (10, 1, 1, 1.588812573561084e-5),
    (10, 2, 2, 2.9391220523344347e-5),
    (10, 3, 3, 4.086705694684287e-5),
    (10, 4, 4, 5.061974152456418e-5),
    (10, 5, 5, 5.890776462131795e-5),
    (10, 6, 6, 6.595084287305437e-5),
    (10, 7, 7, 7.193573524791714e-5),
    (10, 8, 8, 7.702118669812162e-5),
    (10, 9, 9, 8.134213026403417e-5),
    (10, 10, 10, 8.501325886262294e-5),
    (10, 11, 100, 1.0470069929669521e-4),
]


def brute_force(edges, vertices, rounds, d=0.85, start=None):
    ids = sorted(set(vertices) | {s for s, _ in edges} | {t for _, t in edges})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    outdeg = np.zeros(n)
    for s, _ in edges:
        outdeg[pos[s]] += 1
    r = np.full(n, 1.0 / n) if start is None else np.array([start.get(v, 0.0) for v in ids])
    for _ in range(rounds):
        inflow = np.zeros(n)
        for s, t in edges:
            inflow[pos[t]] += r[pos[s]] / outdeg[pos[s]]
        m = r[outdeg == 0].sum()
        r = 0.15 / n + d * (inflow + m / n)
    return dict(zip(ids, r))


def test_golden_chain_snapshots(spark):
    edges = chain_edges(spark, 10_000, 100).where("dst != 0")
    graph = build_rank_graph(edges, spark.range(1, 10_001))
    snaps = pagerank_snapshots(graph, (1, 2, 3, 10))
    got = {(r.iteration, r.id): r.rank for r in snaps.where("id <= 100").collect()}
    for rnd, lo, hi, want in GOLDEN:
        for i in range(lo, hi + 1):
            assert math.isclose(got[(rnd, i)], want, rel_tol=1e-12), (rnd, i)
    # later chains repeat the first one
    assert math.isclose(got[(10, 1)], snaps.where("iteration = 10 and id = 9901").first().rank, rel_tol=1e-12)


def test_chain_ranks_keep_sink_row(spark):
    rows = {r.id: r.rank for r in chain_ranks(spark, 4, 2, 2).collect()}
    assert rows[0] == 0.0
    assert math.isclose(rows[1], 0.18890625, rel_tol=1e-12)
    assert math.isclose(rows[2], 0.31109375, rel_tol=1e-12)
    assert math.isclose(sum(rows.values()), 1.0, rel_tol=1e-12)


def test_matches_brute_force_with_odd_rows(spark):
    random.seed(7)
    # Made-up graph with a hub, parallel edges, self-loops and an isolated vertex.
    edges = [(random.randint(1, 40), random.choice([1, 1, 1, random.randint(1, 40)])) for _ in range(300)]
    edges += [(5, 5), (5, 5), (6, 7), (6, 7), (6, 7)]
    vertices = list(range(1, 46))
    df = spark.createDataFrame(edges, "src long, dst long")
    vdf = spark.createDataFrame([(v,) for v in vertices], "id long")
    want = brute_force(edges, vertices, 10)
    for bucket in (None, 3):
        got = {r.id: r.rank for r in pagerank(df, vdf, 10, bucket_edges=bucket).collect()}
        assert set(got) == set(want)
        for v in want:
            assert math.isclose(got[v], want[v], rel_tol=1e-12), v
        assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-12)
        assert min(got.values()) >= 0.15 / len(want) * (1 - 1e-12)


def test_relabelling_and_order_do_not_change_ranks(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1)]
    a = {r.id: r.rank for r in pagerank(spark.createDataFrame(edges, "src long, dst long")).collect()}
    relabel = {1: 50, 2: 10, 3: 70, 4: 20, 5: 90}
    moved = [(relabel[s], relabel[t]) for s, t in reversed(edges)]
    b = {r.id: r.rank for r in pagerank(spark.createDataFrame(moved, "src long, dst long")).collect()}
    for v, rank in a.items():
        assert math.isclose(b[relabel[v]], rank, rel_tol=1e-12)


def test_edge_cases(spark):
    one = pagerank(spark.createDataFrame([], "src long, dst long"), spark.createDataFrame([(1,)], "id long"))
    assert [(r.id, r.rank) for r in one.collect()] == [(1, 1.0)]
    cycle = pagerank(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long"))
    for r in cycle.collect():
        assert math.isclose(r.rank, 1 / 3, rel_tol=1e-12)
    assert pagerank(spark.createDataFrame([], "src long, dst long")).count() == 0
    zero = pagerank(spark.createDataFrame([(0, 1)], "src long, dst long"), iterations=0)
    assert sorted((r.id, r.rank) for r in zero.collect()) == [(0, 0.5), (1, 0.5)]
    with pytest.raises(ValueError):
        pagerank(spark.createDataFrame([(1, 2)], "src long, dst long"), damping=1.5)
    with pytest.raises(ValueError):
        pagerank(spark.createDataFrame([(1, 2)], "src long, dst long"), iterations=-1)
    with pytest.raises(ValueError):
        chain_edges(spark, 10, 0)


def test_null_endpoint_is_an_error(spark):
    df = spark.createDataFrame([(1, None)], "src long, dst long")
    with pytest.raises(Exception, match="NULL endpoint"):
        pagerank(df).collect()


def test_one_step_from_a_given_vector(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 1)]
    start = {1: 0.5, 2: 0.1}
    df = spark.createDataFrame(edges, "src long, dst long")
    graph = build_rank_graph(df)
    start_df = spark.createDataFrame(list(start.items()), "id long, rank double")
    got = {r.id: r.rank for r in final_ranks(rank_rounds(graph, 1, start=start_df), graph).collect()}
    want = brute_force(edges, [], 1, start=start)
    for v in want:
        assert math.isclose(got[v], want[v], rel_tol=1e-12)
    assert math.isclose(sum(got.values()), 0.15 + 0.85 * 0.6, rel_tol=1e-12)


def test_fixed_point_and_seeded(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (6, 6)]
    df = spark.createDataFrame(edges, "src long, dst long")
    graph = build_rank_graph(df)
    ranks, rounds = rank_to_fixed_point(graph, tolerance=1e-7)
    want = brute_force(edges, [], 400)
    for r in ranks.collect():
        assert math.isclose(r.rank, want[r.id], rel_tol=1e-7)
    # Seeded at vertex 1 only: 5 and 6 are never reached and stay exactly 0.
    teleport = spark.createDataFrame([(1, 1.0)], "id long, p double")
    seeded, _ = rank_to_fixed_point(graph, teleport=teleport, tolerance=1e-7)
    got = {r.id: r.rank for r in seeded.collect()}
    assert got[5] == 0.0 and got[6] == 0.0
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-7)


def test_fixed_point_reached_at_once_from_itself(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (6, 6), (1, 7), (1, 8)]  # 4, 7 and 8 dangle
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"))
    want = brute_force(edges, [], 400)
    start = spark.createDataFrame([(v, float(r)) for v, r in want.items()], "id long, rank double")
    ranks, rounds = rank_to_fixed_point(graph, start=start, min_rounds=1)
    assert rounds == 2
    for r in ranks.collect():
        assert math.isclose(r.rank, want[r.id], rel_tol=1e-9)


def test_keyed_fixed_points_sum_to_one_each(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"))
    seeds = spark.createDataFrame([("a", 1, 1.0), ("b", 4, 0.5), ("b", 5, 0.5)], "topic string, id long, p double")
    ranks, _ = rank_to_fixed_point(graph, teleport=seeds, keys=["topic"], tolerance=1e-7)
    got = {(r.topic, r.id): r.rank for r in ranks.collect()}
    # The same recurrence in plain Python, with dangling rank spread over the seeds.
    for topic, p in (("a", {1: 1.0}), ("b", {4: 0.5, 5: 0.5})):
        rank = {v: p.get(v, 0.0) for v in range(1, 6)}
        for _ in range(300):
            jump = 0.15 + 0.85 * rank[4]
            new = {v: jump * p.get(v, 0.0) for v in rank}
            for src, dst in edges:
                new[dst] += 0.85 * rank[src] / sum(s == src for s, _ in edges)
            rank = new
        for v in rank:
            assert math.isclose(got[topic, v], rank[v], rel_tol=1e-7, abs_tol=1e-14)


def test_round_plan_does_not_shuffle_edges(spark):
    df = spark.range(0, 2000).select((F.col("id") % 97).alias("src"), (F.col("id") % 13).alias("dst"))
    # As many buckets as shuffle partitions: the layout of a large graph.
    graph = build_rank_graph(df, partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    captured = []

    def store(round_no, frame):
        captured.append(frame)
        return frame.checkpoint()

    for _ in rank_rounds(graph, 1, store=store):
        pass
    plan = captured[-1]._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Edges and vertices are read from their bucketed tables in place.
    assert "linkrank_links_" in plan
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        captured.clear()
        for _ in rank_rounds(graph, 1, store=store):
            pass
        plan = captured[-1]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) >= 2 and all("Bucketed: true" in line for line in scans)


def test_plan_size_does_not_grow_with_rounds(spark):
    df = spark.range(0, 500).select((F.col("id") % 31).alias("src"), (F.col("id") % 7).alias("dst"))
    graph = build_rank_graph(df)
    sizes = {}

    def store(round_no, frame):
        sizes[round_no] = len(frame._jdf.queryExecution().optimizedPlan().toString().splitlines())
        path = f"{spark.sparkContext.getCheckpointDir()}/plan-size-{round_no}-{random.random()}"
        frame.write.parquet(path)
        return spark.read.parquet(path)

    for _ in rank_rounds(graph, 5, store=store):
        pass
    assert sizes[1] == sizes[5]


def test_fixed_point_that_is_not_reached_is_an_error(spark):
    graph = build_rank_graph(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long"))
    with pytest.raises(RuntimeError, match="after 3 rounds"):
        rank_to_fixed_point(graph, max_rounds=3)


def _stored_rounds():
    """A store for rank rounds, and the list of rounds it has stored."""
    rounds = []

    def store(round_no, frame):
        rounds.append(round_no)
        return table_store(round_no, frame)

    return store, rounds


def test_fixed_point_stores_few_rounds_and_deals_out_a_hub(spark):
    edges = [(1, v) for v in range(2, 30)] + [(v, 1) for v in range(2, 20)] + [(2, 3), (3, 2), (3, 3), (3, 3)]
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"), bucket_edges=5)
    assert graph.nodes.where("fanout > 1").count() == 1
    store, stored = _stored_rounds()
    ranks, rounds = rank_to_fixed_point(graph, tolerance=1e-6, store=store)
    want = brute_force(edges, [], 300)
    got = {r.id: r.rank for r in ranks.collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[v], want[v], rel_tol=1e-6) for v in want)
    assert len(stored) < rounds / 2


def test_keyed_fixed_points_store_few_rounds(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"))
    seeds = spark.createDataFrame([("a", 1, 1.0), ("b", 5, 1.0)], "topic string, id long, p double")
    store, stored = _stored_rounds()
    ranks, rounds = rank_to_fixed_point(graph, teleport=seeds, keys=["topic"], store=store)
    assert ranks.count() == 10 and len(stored) < rounds / 2


def test_seeded_fixed_point_stores_few_rounds(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"))
    store, stored = _stored_rounds()
    ranks, rounds = rank_to_fixed_point(graph, teleport=spark.createDataFrame([(2, 1.0)], "id long, p double"), store=store)
    got = {r.id: r.rank for r in ranks.collect()}
    assert got[5] == 0.0 and got[2] > got[1] > 0.0
    assert len(stored) < rounds / 2


def test_fixed_point_from_earlier_ranks_stores_few_rounds(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"))
    store, stored = _stored_rounds()
    earlier = spark.createDataFrame([(1, 0.5), (2, 0.5), (9, 0.1)], "id long, rank double")  # 9 has left the graph
    ranks, rounds = rank_to_fixed_point(graph, start=earlier, store=store)
    want = brute_force(edges, [], 300)
    got = {r.id: r.rank for r in ranks.collect()}
    assert set(got) == set(want) and all(math.isclose(got[v], want[v], rel_tol=1e-6) for v in want)
    assert len(stored) < rounds / 2


def test_fixed_point_takes_few_rounds(spark):
    pick = random.Random(1)
    edges = [(v, pick.randrange(100)) for v in range(100) if v % 10 for _ in range(6)]  # every tenth vertex dangles
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"))
    ranks, rounds = rank_to_fixed_point(graph, tolerance=1e-7)
    want = brute_force(edges, [], 300)
    assert all(math.isclose(r.rank, want[r.id], rel_tol=1e-7) for r in ranks.collect())
    assert rounds < 45  # 64 if every round only follows the links


def test_last_ranks_store_few_rounds_and_spread_dangling_rank(spark):
    edges = [(1, v) for v in range(2, 30)] + [(v, 1) for v in range(2, 20)] + [(2, 3), (3, 3), (3, 3)]  # 20 to 29 dangle
    vertices = spark.createDataFrame([(90,), (91,)], "id long")
    graph = build_rank_graph(spark.createDataFrame(edges, "src long, dst long"), vertices, bucket_edges=5)
    store, stored = _stored_rounds()
    for rounds in (1, 10):
        want = brute_force(edges, [90, 91], rounds)
        got = {r.id: r.rank for r in ranks_after(graph, rounds, store=store).collect()}
        assert set(got) == set(want) and all(math.isclose(got[v], want[v], rel_tol=1e-12) for v in want)
    assert len(stored) < 14  # each run lays out its blocks, then stores one state per job
    assert "links" not in vars(graph)  # no second copy of the links is written

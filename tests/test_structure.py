"""Structure, history and search operators against plain versions."""

import os
import random
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.operators import anchors, related, spread, structure
from linkrank.operators.hubs import hub_authority_scores
from linkrank.plans import link_queries, structure_queries

SNAPSHOTS = pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])


def _table(data_dir, snapshot, name, key=None):
    rows = pq.read_table(os.path.join(data_dir, snapshot, f"{name}.parquet")).to_pylist()
    return list({r[key]: r for r in rows}.values()) if key else rows


def _graph(data_dir, snapshot):
    edges = [(r["src_id"], r["dst_id"]) for r in _table(data_dir, snapshot, "web_links", "link_id") if r["dst_id"] is not None]
    pages = {r["node_id"] for r in _table(data_dir, snapshot, "web_nodes")}
    return edges, pages | {v for e in edges for v in e}


def _reach(start, after):
    seen, left = set(start), list(start)
    while left:
        new = after[left.pop()] - seen
        seen |= new
        left.extend(new)
    return seen


def _bow_tie(edges, vertices):
    after, before = defaultdict(set), defaultdict(set)
    for a, b in edges:
        after[a].add(b)
        before[b].add(a)
    component = {}
    for v in sorted(vertices):
        if v not in component:
            for u in _reach([v], after) & _reach([v], before):
                component[u] = v
    sizes = defaultdict(int)
    for c in component.values():
        sizes[c] += 1
    core = min(sizes, key=lambda c: (-sizes[c], c))
    out, into = _reach([core], after), _reach([core], before)
    near = _reach([core], defaultdict(set, {v: after[v] | before[v] for v in vertices}))
    region = lambda v: "core" if component[v] == core else "in" if v in into else "out" if v in out else "tendril" if v in near else "disconnected"
    return {(v, component[v], region(v)) for v in vertices}


@SNAPSHOTS
def test_bow_tie_of_the_crawl(spark, data_dir, snapshot):
    got = {tuple(r) for r in structure_queries.web_bow_tie(spark, os.path.join(data_dir, snapshot)).collect()}
    assert got == _bow_tie(*_graph(data_dir, snapshot))


def test_bow_tie_of_small_graphs(spark):
    rng = random.Random(1)
    cycle = [(i, i % 9 + 1) for i in range(1, 10)]
    chains = [(20, 21), (21, 1), (3, 30), (30, 31), (20, 40), (50, 51), (51, 50), (60, 60), (1, 2), (70, 71)]
    loose = [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(70)]
    edges = cycle + chains + loose
    vertices = {v for e in edges for v in e} | {999}
    make = lambda e: structure.bow_tie(spark.createDataFrame(e, "src long, dst long"), spark.createDataFrame([(999,)], "id long"))
    forward = {tuple(r) for r in make(edges).collect()}
    assert forward == _bow_tie(edges, vertices)
    swapped = {"in": "out", "out": "in"}
    backward = {tuple(r) for r in make([(b, a) for a, b in edges]).collect()}
    assert backward == {(v, c, swapped.get(r, r)) for v, c, r in forward}


# A made-up hub: 400 pages link to page 1, which links back to all of them.
def _hub_links():
    return [(i, 1) for i in range(2, 402)] + [(1, i) for i in range(2, 402)] + [(i, i + 1) for i in range(2, 60)]


def test_rings_around_a_hub(spark):
    edges = spark.createDataFrame(_hub_links() + [(5, 5), (2, 1)], "src long, dst long")
    got = {r.id: r.rings for r in structure.link_rings(edges).collect()}
    want = {i: (i > 2) + (i < 60) for i in range(2, 61)} | {1: 58}
    assert got == want
    assert structure.link_rings(edges.limit(0)).count() == 0


def _related(links, least_shared=2):
    linkers = defaultdict(set)
    for a, b in links:
        linkers[b] |= {a} - {b}
    found = set()
    for a in linkers:
        pairs = [(-len(linkers[a] & linkers[b]) / len(linkers[a] | linkers[b]), -len(linkers[a] & linkers[b]), b) for b in linkers if a != b and linkers[a] & linkers[b]]
        best = sorted(p for p in pairs if -p[1] >= least_shared)[:10]
        found |= {(a, pos, b, -shared, -similarity) for pos, (similarity, shared, b) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("group_targets", [7, 200])
def test_related_pages_of_a_hub(spark, group_targets):
    links = _hub_links() + [(500 + i % 3, 2 + i % 40) for i in range(90)]
    edges = spark.createDataFrame(links, "src long, dst long")
    assert {tuple(r) for r in related.related_pages(edges, group_targets=group_targets).collect()} == _related(links)


@pytest.mark.parametrize("least_shared", [1, 2, 3])
def test_related_pages_share_enough_linkers(spark, least_shared):
    rng = random.Random(2)
    links = [(int(rng.paretovariate(0.5)) % 50, rng.randint(0, 60)) for _ in range(300)]
    edges = spark.createDataFrame(links + links[:50] + [(None, 3), (4, None)], "src long, dst long")
    assert {tuple(r) for r in related.related_pages(edges, least_shared=least_shared).collect()} == _related(links, least_shared)
    assert related.related_pages(edges.limit(0), least_shared=least_shared).count() == 0


def test_tasks_follow_the_pairs_of_related_pages(spark):
    # Two pages link to the same 3,000 others: few links, but nine million pairs to compare.
    edges = spark.range(6000).selectExpr("id % 2 as src", "10 + id div 2 as dst")
    plan = related.related_pages(edges)._jdf.queryExecution().executedPlan().toString()
    assert ", 18), REPARTITION_BY_NUM" in plan


@SNAPSHOTS
def test_hubs_and_authorities(spark, data_dir, snapshot):
    edges, vertices = _graph(data_dir, snapshot)
    hub = dict.fromkeys(vertices, 1.0)
    for _ in range(10):
        authority, new = dict.fromkeys(vertices, 0.0), dict.fromkeys(vertices, 0.0)
        for a, b in edges:
            authority[b] += hub[a]
        for a, b in edges:
            new[a] += authority[b]
        authority, hub = _scaled(authority), _scaled(new)
    got = structure_queries.hub_authority_rank(spark, os.path.join(data_dir, snapshot)).collect()
    assert len(got) == len(vertices)
    for r in got:
        assert r.hub == pytest.approx(hub[r.node_id], rel=1e-9) and r.authority == pytest.approx(authority[r.node_id], rel=1e-9)
    none = hub_authority_scores(spark.createDataFrame([], "src long, dst long"), spark.createDataFrame([(1,)], "id long"))
    assert [tuple(r) for r in none.collect()] == [(1, 0.0, 0.0)]


def _scaled(scores):
    total = sum(scores.values())
    return {v: s / total for v, s in scores.items()}


def _ranks(edges, vertices):
    outdeg, n = defaultdict(int), len(vertices)
    for a, _ in edges:
        outdeg[a] += 1
    rank = dict.fromkeys(vertices, 1 / n)
    for _ in range(10):
        dangling = sum(r for v, r in rank.items() if not outdeg[v])
        new = dict.fromkeys(vertices, 0.15 / n + 0.85 * dangling / n)
        for a, b in edges:
            new[b] += 0.85 * rank[a] / outdeg[a]
        rank = new
    return rank


@SNAPSHOTS
def test_monthly_trend(spark, data_dir, snapshot):
    links = [r for r in _table(data_dir, snapshot, "web_links") if r["dst_id"] is not None]
    changes = [r for r in _table(data_dir, snapshot, "link_changes", "change_id") if r["dst_id"] is not None and (r["op"] or "").strip(" ").lower() in ("add", "remove")]
    changes.sort(key=lambda r: (r["event_time"], r["change_id"]))
    utc = lambda t: t if t.tzinfo else t.replace(tzinfo=timezone.utc)
    want, before = {}, {}
    for month in (4, 5, 6, 7):
        t = datetime(2026, month, 1, tzinfo=timezone.utc)
        pairs = {(r["src_id"], r["dst_id"]): True for r in links if utc(r["crawled_at"]) < t}
        pairs |= {(r["src_id"], r["dst_id"]): r["op"].strip(" ").lower() == "add" for r in changes if utc(r["event_time"]) < t}
        edges = [p for p, there in pairs.items() if there]
        vertices = {r["node_id"] for r in _table(data_dir, snapshot, "web_nodes") if utc(r["first_seen"]) < t} | {v for e in edges for v in e}
        scores = {v: r * len(vertices) for v, r in _ranks(edges, vertices).items()}
        want |= {(t.date(), v): (s, before.get(v)) for v, s in scores.items()}
        before = scores
    got = structure_queries.monthly_rank_trend(spark, os.path.join(data_dir, snapshot)).collect()
    assert len(got) == len(want)
    for r in got:
        score, previous = want[r.snapshot, r.node_id]
        assert r.score == pytest.approx(score, rel=1e-9)
        assert r.previous_score == (None if previous is None else pytest.approx(previous, rel=1e-9))


@SNAPSHOTS
def test_anchor_index(spark, data_dir, snapshot):
    root = os.path.join(data_dir, snapshot)
    ranks = {r.id: r.rank for r in link_queries.link_ranks(spark, root).collect()}
    sources = defaultdict(set)
    for r in _table(data_dir, snapshot, "web_links", "link_id"):
        if r["dst_id"] is not None and r["anchor"] is not None and r["src_id"] != r["dst_id"]:
            for gap in "\t\r\n":
                r["anchor"] = r["anchor"].replace(gap, " ")
            for term in r["anchor"].lower().split(" "):
                if term:
                    sources[term, r["dst_id"]].add(r["src_id"])
    index = structure_queries.anchor_search_index(spark, root)
    got = {(r.term, r.node_id): (r.sources, r.score) for r in index.collect()}
    assert got.keys() == sources.keys()
    for key, pages in sources.items():
        assert got[key] == (len(pages), pytest.approx(sum(ranks[p] for p in pages), rel=1e-9))
    term = min(sources)[0]
    found = anchors.pages_for_term(index, term)
    assert {r.node_id for r in found.collect()} == {page for word, page in sources if word == term}
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # only then does the plan show buckets
    assert "SelectedBucketsCount: 1 out of 8" in anchors.pages_for_term(index, term)._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_common_word_is_written_by_several_tasks(spark, scratch):
    links = spark.range(1, 2001).select(F.col("id").alias("link_id"), F.lit(0).cast("long").alias("src_id"), F.col("id").alias("dst_id"), F.lit("Home page").alias("anchor"))
    ranks = spark.createDataFrame([(0, 0.5)], "id long, rank double")
    index = anchors.build_anchor_index(links, ranks, f"{scratch}/index", buckets=4, word_rows=200)
    assert index.count() == 4000 and anchors.pages_for_term(index, "HOME").count() == 2000
    assert index.where("term = 'home'").select(F.input_file_name()).distinct().count() > 1


def test_verdicts_spread_over_template_links(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    read = lambda name: spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    pages = read("web_nodes").join(read("page_reviews"), "node_id", "left").select(F.col("node_id").alias("id"), F.coalesce("spam_label", "verdict").alias("truth"))
    hidden = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    links = read("footer_links").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    scores = spread.spread_labels(links, pages.select("id", F.when(~hidden, F.col("truth")).alias("label")))
    judged = spread.spam_verdicts(scores).join(pages.where(hidden & F.col("truth").isNotNull()), "id").toPandas()
    places, spam = judged["spam_score"].rank(), judged["truth"] == 1
    auc = (places[spam].sum() - spam.sum() * (spam.sum() + 1) / 2) / (spam.sum() * (~spam).sum())
    assert auc >= 0.8, auc
    assert judged["is_spam"][spam].mean() > 0.6 > 0.3 > judged["is_spam"][~spam].mean()

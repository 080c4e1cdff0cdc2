import math
import os

import pytest

from linkrank.operators.graphs import Graph
from linkrank.plans import jobs
from linkrank.plans.crawl_queries import ingest_links_job
from linkrank.sources.state_text import RejectedStateLine
from linkrank.sources.tables import read_table


class Stop(Exception):
    pass


def _graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (5, 5)], "src long, dst long")
    vertices = spark.createDataFrame([(6,)], "id long")
    return Graph(edges, vertices)


def test_link_rank_job_resumes_after_a_stop(spark, scratch, monkeypatch):
    unbroken = {r.node_id: r.rank for r in jobs.link_rank_job(_graph(spark), os.path.join(scratch, "a"), 6).collect()}
    real_rounds = jobs.rank_rounds

    def stopping(*args, **kwargs):
        for i, item in enumerate(real_rounds(*args, **kwargs)):
            yield item
            if item[0] == 3:
                raise Stop()

    out = os.path.join(scratch, "b")
    monkeypatch.setattr(jobs, "rank_rounds", stopping)
    with pytest.raises(Stop):
        jobs.link_rank_job(_graph(spark), out, 6)
    monkeypatch.setattr(jobs, "rank_rounds", real_rounds)
    rounds = sorted(os.listdir(os.path.join(out, "rounds")))
    assert rounds == ["round-00001", "round-00002", "round-00003"]
    resumed = {r.node_id: r.rank for r in jobs.link_rank_job(_graph(spark), out, 6).collect()}
    assert sorted(os.listdir(os.path.join(out, "rounds")))[-1] == "round-00006"
    for v, rank in unbroken.items():
        assert math.isclose(resumed[v], rank, rel_tol=1e-12)


def _state_lines(spark, rows):
    lines = [(i + 1, "part-r-00000", line) for i, line in enumerate(rows)]
    return spark.createDataFrame(lines, "line_id long, shard string, line string")


STATE = ["0\tdummy,0", "1\t2,0.25", "2\t0,0.25", "3\t4,0.25", "4\t0,0.25"]


def test_deferred_jobs_fail_on_rejected_lines(spark, scratch):
    bad = _state_lines(spark, STATE + ["5\t6;0.1"])
    with pytest.raises(RejectedStateLine, match="state line 6"):
        jobs.deferred_rank_job(bad, os.path.join(scratch, "x"), 2)


def test_deferred_resume_matches_unbroken_run(spark, scratch, monkeypatch):
    lines = _state_lines(spark, STATE)
    unbroken = {r.id: r.rank for r in jobs.deferred_rank_job(lines, os.path.join(scratch, "a"), 2).collect()}
    assert math.isclose(unbroken[1], 0.25140625) and math.isclose(unbroken[4], 0.28328125)
    real = jobs.deferred_ops.deferred_rounds

    def stopping(*args, **kwargs):
        for item in real(*args, **kwargs):
            yield item
            if item[0] == 1:
                raise Stop()

    out = os.path.join(scratch, "b")
    monkeypatch.setattr(jobs.deferred_ops, "deferred_rounds", stopping)
    with pytest.raises(Stop):
        jobs.deferred_resume_job(lines, out, 2)
    monkeypatch.setattr(jobs.deferred_ops, "deferred_rounds", real)
    resumed = {r.id: r.rank for r in jobs.deferred_resume_job(lines, out, 2).collect()}
    assert set(resumed) == set(unbroken)
    for v in unbroken:
        assert math.isclose(resumed[v], unbroken[v], rel_tol=1e-12)


def test_chain_job_validates_and_writes_tuples(spark, scratch):
    with pytest.raises(ValueError):
        jobs.chain_rank_job(spark, 100, os.path.join(scratch, "k"), k=0)
    with pytest.raises(ValueError):
        jobs.chain_rank_job(spark, 100, os.path.join(scratch, "d"), damping=1.2)
    out = os.path.join(scratch, "chains")
    rows = {r.id: r.rank for r in jobs.chain_rank_job(spark, 10_000, out, k=100, iterations=10).collect()}
    assert len(rows) == 1001 and rows[0] == 0.0
    assert math.isclose(rows[10], 8.501325886262294e-5, rel_tol=1e-12)
    assert math.isclose(rows[101], 1.588812573561084e-5, rel_tol=1e-12)
    with pytest.raises(Exception, match="already exists"):
        jobs.chain_rank_job(spark, 100, out)


def test_ingest_is_idempotent(spark, data_dir, scratch):
    links = read_table(spark, os.path.join(data_dir, "sf0.001"), "web_links")
    first = ingest_links_job(links, scratch).count()
    again = ingest_links_job(links, scratch).count()
    assert first == again == links.where("dst_id is not null").select("link_id").distinct().count()


def test_link_rank_job_survives_a_stop_in_the_final_write(spark, scratch):
    unbroken = {r.node_id: r.rank for r in jobs.link_rank_job(_graph(spark), os.path.join(scratch, "a"), 3).collect()}
    out = os.path.join(scratch, "b")
    os.makedirs(os.path.join(out, "ranks"))  # a folder without its success marker
    got = {r.node_id: r.rank for r in jobs.link_rank_job(_graph(spark), out, 3).collect()}
    assert got == pytest.approx(unbroken, rel=1e-12)
    assert jobs.link_rank_job(_graph(spark), out, 3).count() == len(unbroken)


def test_ingest_runs_again_without_unresolved_rows(spark, scratch, data_dir):
    links = read_table(spark, f"{data_dir}/sf0.001", "web_links").where("dst_id is not null")
    first = ingest_links_job(links, scratch).count()
    assert ingest_links_job(links, scratch).count() == first > 0

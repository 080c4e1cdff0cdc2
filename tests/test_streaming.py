import datetime
import os

import pytest

from pyspark.sql import functions as F

from linkrank.operators import changes as batch_changes
from linkrank.operators.quality import valid_changes
from linkrank.plans import stream_queries
from linkrank.streaming import changes as streams

T0 = datetime.datetime(2026, 3, 1, 10, 0, 0)
H = datetime.timedelta(hours=1)
SCHEMA = "change_id long, src_id long, dst_id long, op string, event_time timestamp, arrival_time timestamp"

# A made-up feed in arrival order, with a re-delivered record, a late
# record that must still win, bad operations and a NULL target.
FEED = [
    [(1, 1, 2, "add", T0, T0), (2, 1, 3, "add", T0, T0 + 0.1 * H)],
    [(3, 1, 2, "remove", T0 + H, T0 + 1.1 * H), (3, 1, 2, "remove", T0 + H, T0 + 1.1 * H), (4, 2, 3, "ADD", T0 + H, T0 + 1.2 * H)],
    [(5, 1, 3, " remove ", T0 + 2 * H, T0 + 2.1 * H), (6, 4, 3, "rename", T0 + 2 * H, T0 + 2.2 * H)],
    [(7, 1, 2, "add", T0 + 1.5 * H, T0 + 6 * H), (8, 5, None, "add", T0 + 3 * H, T0 + 6.1 * H), (9, 5, 3, "add", T0 + 3 * H, T0 + 6.2 * H)],
]


def _write_feed(spark, folder, parts, first=0):
    for i, rows in enumerate(parts, start=first):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stream(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    return streams.read_change_stream(spark, folder + "/*", schema, files_per_batch=1)


def test_upsert_stream_survives_restart_and_matches_batch(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    _write_feed(spark, feed_dir, FEED[:2])
    table, counts, ckpt = (os.path.join(scratch, n) for n in ("pairs", "sources", "ckpt"))
    streams.start_link_upsert(_stream(spark, feed_dir), table, ckpt, counts).awaitTermination()
    _write_feed(spark, feed_dir, FEED[2:], first=2)
    streams.start_link_upsert(_stream(spark, feed_dir), table, ckpt, counts).awaitTermination()

    all_rows = spark.createDataFrame([r for part in FEED for r in part], SCHEMA)
    want = {tuple(r) for r in batch_changes.latest_changes(valid_changes(all_rows)).collect()}
    got = {tuple(r) for r in streams.read_keyed_table(spark, table, ["src_id", "dst_id"]).collect()}
    assert got == want
    present = {(s, d) for s, d, p, _, _ in want if p}
    want_counts = {}
    for _, d in present:
        want_counts[d] = want_counts.get(d, 0) + 1
    got_counts = {r.dst_id: r.sources for r in streams.read_source_counts(spark, counts).collect()}
    assert got_counts == want_counts


def test_hourly_counts_use_arrival_deadline(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    _write_feed(spark, feed_dir, FEED)
    out, emitted, ckpt = (os.path.join(scratch, n) for n in ("hours", "emitted", "ckpt"))
    streams.start_hourly_counts(_stream(spark, feed_dir), out, ckpt, emitted).awaitTermination()
    got = {r.window_start: (r.adds, r.removes) for r in streams.read_hourly_counts(spark, out).collect()}
    # Change 7 (hour 11:00) arrives at 16:00, after the 14:00 deadline, and
    # change 9 (hour 13:00) at 16:12, after 16:00: neither is counted. The
    # copy of change 3 counts once.
    assert got == {T0: (2, 0), T0 + H: (1, 1), T0 + 2 * H: (0, 1)}
    # Hours close once the feed passes their deadline; each is emitted once.
    rows = streams.read_batches(spark, emitted).collect()
    assert sorted(r.window_start for r in rows) == [T0, T0 + H, T0 + 2 * H]


def test_rank_refresh_ends_at_the_fixed_point_of_the_merged_graph(spark, scratch):
    from linkrank.operators.ranking import build_rank_graph, rank_to_fixed_point

    feed_dir = os.path.join(scratch, "feed")
    _write_feed(spark, feed_dir, FEED)
    base = spark.createDataFrame([(1, 4), (2, 1), (3, 1), (4, 5)], "src_id long, dst_id long")
    pages = spark.createDataFrame([(v,) for v in range(1, 8)], "id long")
    work = os.path.join(scratch, "work")
    streams.start_rank_refresh(_stream(spark, feed_dir), base, pages, work).awaitTermination()
    got = {r.id: r.rank for r in streams.read_latest_ranks(spark, work).collect()}

    all_rows = spark.createDataFrame([r for part in FEED for r in part], SCHEMA)
    merged = batch_changes.upsert_link_changes(base, all_rows)
    edges = merged.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    want_df, _ = rank_to_fixed_point(build_rank_graph(edges, pages), tolerance=1e-9)
    want = {r.id: r.rank for r in want_df.collect()}
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) <= 1e-6 * want[v]


def test_upsert_stream_restarts_after_a_stop_before_the_commit(spark, scratch, monkeypatch):
    feed_dir = os.path.join(scratch, "feed")
    _write_feed(spark, feed_dir, FEED)
    table, counts, ckpt = (os.path.join(scratch, n) for n in ("pairs", "sources", "ckpt"))
    write = streams.append_batch_once

    def stopping(df, table_dir, batch_id):
        write(df, table_dir, batch_id)
        if batch_id == 2 and table_dir == counts:
            raise RuntimeError("stopped after the write")

    monkeypatch.setattr(streams, "append_batch_once", stopping)
    with pytest.raises(Exception, match="stopped after the write"):
        streams.start_link_upsert(_stream(spark, feed_dir), table, ckpt, counts).awaitTermination()
    monkeypatch.setattr(streams, "append_batch_once", write)
    streams.start_link_upsert(_stream(spark, feed_dir), table, ckpt, counts).awaitTermination()
    all_rows = spark.createDataFrame([r for part in FEED for r in part], SCHEMA)
    want = {tuple(r) for r in batch_changes.latest_changes(valid_changes(all_rows)).collect()}
    assert {tuple(r) for r in streams.read_keyed_table(spark, table, ["src_id", "dst_id"]).collect()} == want


@pytest.fixture
def snapshot(spark, scratch):
    """A made-up snapshot whose change feed is a folder of several files."""
    rows = [r for part in FEED for r in part]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(scratch, "link_changes.parquet"))
    links = spark.createDataFrame([(1, 4), (2, 1), (4, 5)], "src_id long, dst_id long")
    links.write.parquet(os.path.join(scratch, "web_links.parquet"))
    pages = spark.createDataFrame([(v,) for v in range(1, 8)], "node_id long")
    pages.write.parquet(os.path.join(scratch, "web_nodes.parquet"))
    return scratch


def test_hourly_query_reads_a_feed_of_several_files(spark, snapshot):
    hours = {tuple(r) for r in stream_queries.stream_hourly_link_changes(spark, snapshot).collect()}
    assert hours == {(T0, 2, 0), (T0 + H, 1, 1), (T0 + 2 * H, 0, 1)}


def test_indegree_query_reads_a_feed_of_several_files(spark, snapshot):
    assert {tuple(r) for r in stream_queries.stream_indegree_counts(spark, snapshot).collect()} == {(2, 1), (3, 2)}


def test_upsert_query_reads_a_feed_of_several_files(spark, snapshot):
    rows = spark.createDataFrame([r for part in FEED for r in part], SCHEMA)
    want = batch_changes.latest_changes(valid_changes(rows))
    got = stream_queries.stream_link_upsert(spark, snapshot)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_rank_refresh_query_reads_a_feed_of_several_files(spark, snapshot):
    ranks = {r.node_id: r.rank for r in stream_queries.stream_rank_refresh(spark, snapshot).collect()}
    assert sorted(ranks) == list(range(1, 8))
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert ranks[3] > ranks[6]  # only the feed links to page 3

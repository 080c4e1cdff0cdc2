import datetime
from linkrank.operators import changes, quality
from linkrank.plans.crawl_queries import VersionedTable, merge_link_changes_job

T0 = datetime.datetime(2026, 3, 1, 10, 0, 0)


LINK_COLUMNS = "link_id long, src_id long, dst_id long, dst_url string"


def test_link_targets(spark):
    # Made-up pages; 11 is a second address of 10, and the host of 13 ends in a blank.
    pages = [(10, "https://a.test/x"), (11, "HTTP://A.test/x/#top"), (12, " https://b.test/x"), (13, "https://c.test /y"), (14, "no address")]
    links = [
        (1, 12, 11, "https://a.test/x"),
        (2, 11, 10, " /x/ "),
        (3, 12, 10, "/x"),
        (4, 99, 12, "/x"),  # on an unknown page
        (5, 13, 13, "/y"),
        (6, 14, None, "/x"),
        (7, 10, None, None),
        (8, 10, 98, "mailto:someone@a.test"),
        (9, 10, None, "https://a.test/x"),
        (10, 10, 98, "https://a.test/x"),
    ]
    want = [(1, 11, 10, True), (2, 10, 10, True), (3, 10, 12, False), (4, 12, None, False), (5, 13, 13, True)]
    want += [(6, None, None, None), (7, None, None, None), (8, 98, None, None), (9, None, 10, False), (10, 98, 10, False)]
    pages = spark.createDataFrame(pages, "node_id long, url string")
    got = quality.resolve_link_targets(spark.createDataFrame(links + links[:7], LINK_COLUMNS), pages)
    assert sorted(map(tuple, got.collect())) == want
    assert quality.resolve_link_targets(spark.createDataFrame([], LINK_COLUMNS), pages).count() == 0


def _shuffled_bytes(node):
    own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


def test_whole_link_urls_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages = session.createDataFrame([(1, "https://a.test/")], "node_id long, url string")
    links = session.createDataFrame([(i, 1, 1, f"https://a.test/{i:02000}") for i in range(100)], LINK_COLUMNS)
    resolved = quality.resolve_link_targets(links, pages)
    assert len(resolved.collect()) == 100
    assert _shuffled_bytes(resolved._jdf.queryExecution().executedPlan()) < 1.5 * 100 * 2000


def test_seed_statuses(spark):
    seeds = spark.createDataFrame(
        [
            (1, "Music ", 10, 2.0, T0),
            (2, "music", 10, 3.0, T0),
            (3, "music", 10, 3.0, T0),
            (4, "music", 11, None, T0),
            (5, "music", 99, 1.0, T0),
            (6, "sports", 10, -1.0, T0),
        ],
        "seed_id long, topic string, node_id long, weight double, added_at timestamp",
    )
    nodes = spark.createDataFrame([(10,), (11,)], "node_id long")
    got = {r.seed_id: (r.topic_norm, r.status) for r in quality.validate_seeds(seeds, nodes).collect()}
    assert got == {
        1: ("music", "duplicate"),
        2: ("music", "ok"),
        3: ("music", "duplicate"),
        4: ("music", "bad_weight"),
        5: ("music", "unknown_page"),
        6: ("sports", "bad_weight"),
    }
    p = {r.id: r.p for r in quality.seed_distribution(seeds).collect()}
    assert p == {10: 0.75, 99: 0.25}


def _changes(spark, rows):
    return spark.createDataFrame(
        rows, "change_id long, src_id long, dst_id long, op string, event_time timestamp, arrival_time timestamp"
    )


def test_merge_latest_valid_change_wins(spark):
    h = datetime.timedelta(hours=1)
    feed = _changes(
        spark,
        [
            (1, 1, 2, "remove", T0, T0),
            (2, 1, 2, " ADD ", T0 + h, T0 + 5 * h),
            (2, 1, 2, " ADD ", T0 + h, T0 + 5 * h),
            (3, 1, 3, "add", T0, T0),
            (4, 1, 3, "Remove", T0, T0),
            (5, 1, 4, "rename", T0, T0),
            (6, 1, None, "add", T0, T0),
            (7, 5, 6, None, T0, T0),
        ],
    )
    base = spark.createDataFrame([(1, 3), (1, 4), (8, 9)], "src_id long, dst_id long")
    got = {(r.src_id, r.dst_id): r.source for r in changes.upsert_link_changes(base, feed).collect()}
    assert got == {(1, 2): "change", (1, 4): "base", (8, 9): "base"}
    invalid = {r.change_id: r.reason for r in quality.invalid_change_records(feed).collect()}
    assert invalid == {5: "unknown_op", 6: "null_target", 7: "unknown_op"}
    assert changes.ignored_change_count(feed) == 3
    # Applying the feed again to the merged pairs changes nothing.
    merged = changes.upsert_link_changes(base, feed).select("src_id", "dst_id")
    again = {(r.src_id, r.dst_id) for r in changes.upsert_link_changes(merged, feed).collect()}
    assert again == set(got)


def test_feeds_merge_in_any_order(spark, scratch):
    h = datetime.timedelta(hours=1)
    older = _changes(spark, [(1, 1, 2, "remove", T0, T0), (2, 8, 9, "remove", T0, T0), (3, 1, 3, "add", T0, T0)])
    newer = _changes(spark, [(4, 1, 2, "add", T0 + h, T0 + h), (5, 1, 3, "remove", T0 + h, T0 + h)])
    base = spark.createDataFrame([(1, 2), (8, 9), (7, 7)], "src_id long, dst_id long")
    for name, feeds in (("a", (older, newer)), ("b", (newer, older, newer))):
        table = VersionedTable(spark, f"{scratch}/{name}")
        for feed in feeds:
            merged, ignored = merge_link_changes_job(table, feed, base)
        assert ignored == 0
        assert {tuple(r) for r in merged.collect()} == {(1, 2, "change"), (7, 7, "base")}


def test_crawl_summaries(spark):
    d = datetime.timedelta
    links = spark.createDataFrame(
        [
            (1, 10, 11, "u", T0, T0 + d(hours=1)),
            (1, 10, 11, "u", T0, T0 + d(hours=1)),
            (2, 10, None, "javascript:", T0, T0 + d(hours=25)),
            (3, 12, 10, "u", T0 + d(days=1), T0 + d(days=1, hours=2)),
        ],
        "link_id long, src_id long, dst_id long, dst_url string, crawled_at timestamp, ingested_at timestamp",
    )
    rows = {r.day: (r.links, r.sources, r.unresolved, r.late) for r in quality.crawl_day_summary(links).collect()}
    assert rows == {datetime.date(2026, 3, 1): (2, 1, 1, 1), datetime.date(2026, 3, 2): (1, 1, 0, 0)}
    late = quality.late_link_arrivals(links).collect()
    assert [(r.link_id, r.delay_hours) for r in late] == [(2, 25.0)]
    assert {r.link_id: r.copies for r in quality.dedupe_report(links).collect()} == {1: 2}
    nodes = spark.createDataFrame([(10,), (11,)], "node_id long")
    reasons = {r.link_id: r.reason for r in quality.quarantine_links(links, nodes).collect()}
    assert reasons == {2: "unresolved_target", 3: "unknown_source"}


def test_host_names(spark):
    hosts = spark.createDataFrame(
        [(1, "a.test"), (2, "A.TEST."), (3, "b.test")], "host_id long, host_name string"
    )
    got = {r.host_id: (r.norm_name, r.canonical_host_id) for r in quality.normalize_hosts(hosts).collect()}
    assert got == {1: ("a.test", 1), 2: ("a.test", 1), 3: ("b.test", 3)}

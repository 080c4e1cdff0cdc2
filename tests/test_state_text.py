import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.ordering import sort_by_text_key
from linkrank.sources import state_text as text


def lines_df(spark, lines):
    rows = [(i + 1, "part-r-00000", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, shard string, line string")


def test_parse_accepts_and_rejects(spark):
    lines = [
        "0\tdummy,0",
        "1\t2,1.585E-5",
        "2\t0,0.0013\r",
        "3\tnull,1e-3",
        "4\t5,-2.5",
        "5\t6,abc",
        "6\t7,",
        "7 8,0.1",
        " 8\t9,0.1",
        "9\tdummy,0.1",
        "0\t3,0.1",
        "10\t11;0.1",
        "",
        "11\t12,0.1\r\r",
        "12\t13,1e999",
        "99999999999999999999\t1,0.1",
    ]
    parsed = {r.line_id: (r.id, r.next, r.rank) for r in text.read_state_text(lines_df(spark, lines)).collect()}
    assert parsed == {
        1: (0, None, 0.0),
        2: (1, 2, 1.585e-5),
        3: (2, 0, 0.0013),
        4: (3, None, 0.001),
        5: (4, 5, -2.5),
    }
    rejected = {r.line_id: r.reason for r in text.validate_state_text(lines_df(spark, lines)).collect()}
    assert set(rejected) == set(range(6, 17))
    assert set(rejected.values()) == {"malformed"}


def test_repeated_ids_are_all_rejected_and_runs_fail(spark):
    lines = lines_df(spark, ["1\t2,0.5", "1\t3,0.25", "2\t0,0.25", "0\tdummy,0.0"])
    rejected = {r.line_id: r.reason for r in text.validate_state_text(lines).collect()}
    assert rejected == {1: "repeated_id", 2: "repeated_id"}
    with pytest.raises(text.RejectedStateLine, match="state line 1"):
        text.accepted_state(lines, "fail")
    state, _ = text.accepted_state(lines, "keep_apart")
    assert sorted(r.id for r in state.collect()) == [0, 2]


def test_written_lines_are_exact_and_round_trip(spark, scratch):
    state = spark.createDataFrame(
        [(0, None, 0.0), (1, 2, 1.0e-6), (2, None, 1.585e-5), (10, 1, 0.0013)],
        "id long, next long, rank double",
    )
    path = os.path.join(scratch, "state")
    text.write_state_text(state, path, ordered=True)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    written = [line.rstrip("\n") for f in files for line in open(os.path.join(path, f))]
    assert written == ["0\tdummy,0.0", "1\t2,1.0E-6", "10\t1,0.0013", "2\tnull,1.585E-5"]
    back = text.read_state_text(text.read_lines(spark, path)).select("id", "next", "rank")
    assert sorted(back.collect()) == sorted(state.collect())
    with pytest.raises(Exception, match="already exists"):
        text.write_state_text(state, path)


def test_rank_tsv_and_tuples(spark, scratch):
    ranks = spark.createDataFrame([(0, 0.0), (1, 1.585e-5), (2, 1.0085e-4)], "id long, rank double")
    tsv = os.path.join(scratch, "tsv")
    text.write_rank_tsv(ranks, tsv)
    assert sorted(text.read_rank_tsv(spark, tsv).collect()) == [(1, 1.585e-5), (2, 1.0085e-4)]
    tuples = os.path.join(scratch, "tuples")
    text.write_rank_tuples(ranks, tuples)
    lines = sorted(r.value for r in spark.read.text(tuples).collect())
    assert lines == ["(0,0.0)", "(1,1.585E-5)", "(2,1.0085E-4)"]
    assert sorted(text.read_rank_tuples(spark, tuples).collect()) == sorted(ranks.collect())


def test_text_key_order(spark):
    state = spark.range(0, 13).select("id", F.lit(None).cast("long").alias("next"), F.lit(0.0).alias("rank"))
    ordered = [r.id for r in sort_by_text_key(state).orderBy("pos").collect()]
    assert ordered == [0, 1, 10, 11, 12, 2, 3, 4, 5, 6, 7, 8, 9]


def test_an_accepted_state_is_parsed_once(spark):
    state, rejected = text.accepted_state(lines_df(spark, ["1\t2,0.5", "2\t0,0.25", "0\tdummy,0.0", "3;4"]), "keep_apart")
    for df in (state, rejected):
        assert "RLIKE" not in df._jdf.queryExecution().optimizedPlan().toString().upper()
    assert sorted(state.collect(), key=lambda r: r.id) == [(0, None, 0.0), (1, 2, 0.5), (2, 0, 0.25)]
    assert [r.line_id for r in rejected.collect()] == [4]

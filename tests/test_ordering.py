import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linkrank.operators.ordering import best_rank_first, next_in_group, top_k, top_k_per_group, with_row_position


def test_next_in_group_equals_window_lead(spark):
    rng = random.Random(5)
    # Made-up rows: group 1 holds a third of them, sort keys repeat and may be NULL.
    rows = []
    for i in range(600):
        group = 1 if i % 3 == 0 else rng.randint(2, 40)
        when = None if rng.random() < 0.1 else rng.randint(1, 20)
        rows.append((group, when, i))
    df = spark.createDataFrame(rows, "g long, t long, k long")
    order = [F.col("t").asc_nulls_first(), F.col("k")]
    got = {r.k: r.next for r in next_in_group(df, ["g"], order, "k").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.k: r.next for r in df.select("k", F.lead("k").over(w).alias("next")).collect()}
    assert got == want


def test_row_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(7)
    rows = with_row_position(df, [F.col("v")], "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 1001))
    assert all(r.pos == r.v + 1 for r in rows)


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [(1, 10, 0.5), (1, 11, 0.7), (1, 12, 0.7), (1, 13, 0.1), (2, 20, 0.3)], "g long, id long, rank double"
    )
    got = {(r.g, r.pos): r.id for r in top_k_per_group(df, ["g"], 2, [F.col("rank").desc(), F.col("id")]).collect()}
    assert got == {(1, 1): 11, (1, 2): 12, (2, 1): 20}


def test_nearly_equal_ranks_are_tied(spark):
    rows = [(3, 0.1 + 0.2), (2, 0.3), (1, 0.2999), (5, 0.0), (4, 0.0), (6, 3e-17)]
    ranks = spark.createDataFrame(rows, "id long, rank double")
    assert [r.id for r in top_k(ranks, 6, best_rank_first()).orderBy("pos").collect()] == [2, 3, 1, 6, 4, 5]

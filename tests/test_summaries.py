import math
import random

from pyspark.sql import functions as F

from linkrank.operators import approx
from linkrank.operators.montecarlo import monte_carlo_pagerank
from linkrank.operators.ranking import pagerank


def test_heavy_hitters_bounds(spark):
    random.seed(3)
    # Made-up skewed stream: one key with a third of the rows, a few warm keys, a long tail.
    values = [1] * 3000 + [2] * 200 + [3] * 60 + [random.randint(10, 5000) for _ in range(5740)]
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(4)
    e = len(values)
    got = {r.key: r["count"] for r in approx.heavy_hitters(df, "k", 0.0095, 200).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for key, true in exact.items():
        if true >= 0.01 * e:
            assert key in got
        if true < 0.005 * e:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - e / 201 <= est <= exact[key]


def test_quantiles_take_data_values(spark):
    df = spark.range(1, 10_001).select((F.col("id") * 0.5).alias("score"))
    rows = {r.q: r.value for r in approx.approx_quantiles(df, "score").collect()}
    assert set(rows) == {0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99}
    for q, value in rows.items():
        assert abs(value / 5000.0 - q) <= 0.01


def test_monte_carlo_close_to_exact(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (4, 4)], "src long, dst long")
    exact = {r.id: r.rank for r in pagerank(edges, iterations=200).collect()}
    est = {r.id: r.rank for r in monte_carlo_pagerank(edges, walks_per_vertex=400, seed=5).collect()}
    assert math.isclose(sum(est.values()), 1.0, rel_tol=1e-9)
    for v, rank in exact.items():
        assert abs(est[v] - rank) <= 0.1 * rank


def test_monte_carlo_with_a_hub(spark):
    # A page that a tenth of all links point to; the rest form a ring with chords.
    links = [(i, (i + k) % 90 + 1) for i in range(1, 91) for k in (1, 7, 11, 13, 17, 19, 23, 29, 31)]
    edges = spark.createDataFrame(links + [(i, 100) for i in range(1, 91)], "src long, dst long")
    exact = {r.id: r.rank for r in pagerank(edges, iterations=20, damping=0.5).collect()}
    for seed in (0, 1, 2):
        est = {r.id: r.rank for r in monte_carlo_pagerank(edges, walks_per_vertex=100, damping=0.5, seed=seed).collect()}
        assert abs(est[100] - exact[100]) <= 0.1 * exact[100]

"""Properties of the rank engine on random small graphs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators.ranking import pagerank

edge_lists = st.lists(
    st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=40
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, extra=st.lists(st.integers(13, 15), max_size=3, unique=True), salt=st.booleans())
def test_ranks_sum_to_one_and_respect_the_floor(spark, edges, extra, salt):
    df = spark.createDataFrame(edges, "src long, dst long")
    vertices = spark.createDataFrame([(v,) for v in extra], "id long")
    ranks = {r.id: r.rank for r in pagerank(df, vertices, 10, bucket_edges=2 if salt else None).collect()}
    n = len({v for e in edges for v in e} | set(extra))
    assert len(ranks) == n
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-12)
    assert min(ranks.values()) >= 0.15 / n * (1 - 1e-12)

import math

import pytest

from linkrank.operators import deferred

# Starting state of k = 2 chains: (id, next, rank), the sink first.
K2_STATE = [(0, None, 0.0), (1, 2, 0.25), (2, 0, 0.25), (3, 4, 0.25), (4, 0, 0.25)]


def state_df(spark, rows=K2_STATE):
    return spark.createDataFrame(rows, "id long, next long, rank double")


def as_map(df, col="rank"):
    return {r.id: r[col] for r in df.collect()}


@pytest.mark.parametrize(
    "teleport,r1,r2,fold",
    [
        ("normalized", (0.0375, 0.25, 0.4625), (0.13578125, 0.16765625, 0.4625), (0.25140625, 0.28328125)),
        ("unnormalized", (0.15, 0.3625, 0.575), (0.2721875, 0.3996875, 0.76625), (0.46375, 0.59125)),
    ],
)
def test_k2_rounds_and_fold(spark, teleport, r1, r2, fold):
    state = state_df(spark)
    one = as_map(deferred.deferred_step(state, 0.85, teleport))
    assert math.isclose(one[1], r1[0]) and math.isclose(one[3], r1[0])
    assert math.isclose(one[2], r1[1]) and math.isclose(one[4], r1[1])
    assert math.isclose(one[0], r1[2])
    frame, n = deferred.deferred_frame(state)
    rows = list(deferred.deferred_rounds(state, 2, teleport=teleport, frame=frame, n=n))
    two = as_map(rows[-1][1])
    assert math.isclose(two[1], r2[0]) and math.isclose(two[2], r2[1]) and math.isclose(two[0], r2[2])
    folded = as_map(deferred.pagerank_deferred(state, 2, 0.85, teleport))
    assert 0 not in folded
    assert math.isclose(folded[1], fold[0]) and math.isclose(folded[4], fold[1])


def test_step_operators_agree_with_iterated_form(spark):
    state = state_df(spark, [(0, None, 0.1), (1, 2, 0.3), (2, 9, 0.2), (5, 0, 0.4), (6, None, 0.05)])
    frame, n = deferred.deferred_frame(state)
    stepped = as_map(deferred.deferred_step(state, 0.85, "normalized", n))
    iterated = as_map(next(deferred.deferred_rounds(state, 1, frame=frame, n=n))[1])
    assert set(stepped) == set(iterated) == {0, 1, 2, 5, 6, 9}
    for v in stepped:
        assert math.isclose(stepped[v], iterated[v], rel_tol=1e-12)


def test_messages_and_gather(spark):
    state = state_df(spark)
    msgs = deferred.emit_messages(state).collect()
    kinds = sorted(m.kind for m in msgs)
    assert kinds.count("structure") == 5 and kinds.count("edge") == 4 and kinds.count("sink") == 4
    gathered = {r.id: (r.next, r.inflow) for r in deferred.attach_structure(deferred.emit_messages(state)).collect()}
    assert gathered[0] == (None, 0.5)
    assert gathered[2] == (0, 0.25)
    assert gathered[1] == (2, 0.0)
    spread = as_map(deferred.spread_sink_mass(state), "contrib")
    assert spread == {1: 0.0, 2: 0.0, 3: 0.0, 4: 0.0}


def test_state_without_successor_row(spark):
    # Id 7 is only named as a successor: it gets a row with NULL next.
    state = state_df(spark, [(0, None, 0.2), (1, 7, 0.4)])
    out = {r.id: r.next for r in deferred.deferred_step(state).collect()}
    assert out == {0: None, 1: 7, 7: None}

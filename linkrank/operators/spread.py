"""Values that spread along links until nothing changes, or for some rounds.

Both operators use the layout of the rank engine (``build_rank_graph``): edges
stay where they are, and only vertices whose value changed send it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ranking import RankGraph, along_links, build_rank_graph, checkpoint_store


def least_reaching(graph: RankGraph, start: DataFrame) -> DataFrame:
    """The least value from which each vertex can be reached, its own included.

    ``start`` has ``id, part, value``. Values never pass from one part to another,
    and vertices that ``start`` leaves out take no part. A null value waits for
    one to arrive. Returns ``id, value, met``, where ``met`` says that the vertex
    has an in-link from a vertex of its part that had a value at the start.
    """
    state = checkpoint_store(
        0,
        graph.nodes.join(start, "id").select(
            "id", "outdeg", "fanout", "part", "value", F.col("value").isNotNull().alias("fresh"), F.lit(False).alias("met")
        ),
    )
    rounds = 0
    while not state.where("fresh").isEmpty():
        rounds += 1
        arrived = along_links(graph, state.where("fresh"), F.col("value"), ["part"]).agg(F.min("sent").alias("arrived"))
        better = F.col("arrived").isNotNull() & (F.col("value").isNull() | (F.col("arrived") < F.col("value")))
        met = F.col("met") | (F.col("arrived").isNotNull() if rounds == 1 else F.lit(False))
        state = checkpoint_store(
            rounds,
            state.join(arrived, ["id", "part"], "left").select(
                "id", "outdeg", "fanout", "part", F.least("value", "arrived").alias("value"), better.alias("fresh"), met.alias("met")
            ),
        )
    return state.select("id", "value", "met")


def spread_labels(links: DataFrame, labels: DataFrame, rounds: int = 8, prior_links: float = 2.0) -> DataFrame:
    """Score vertices by the labels around them: ``id, label, score``.

    ``links`` (``src, dst``) count once per pair, in both directions.
    ``labels`` has ``id, label`` (0, 1 or null). In each round, a vertex without a
    label takes the mean of its neighbours' scores and of ``prior_links`` further
    ones that hold the mean of all labels. A labelled vertex passes on its
    label, but its own ``score`` comes from its neighbours alone. Without any
    label all scores are 0.5.
    """
    pairs = links.where("src <> dst and src is not null and dst is not null").select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    graph = build_rank_graph(pairs.select("e.*").distinct(), labels)
    mean = labels.agg(F.avg("label")).first()[0]
    mean = 0.5 if mean is None else float(mean)
    state = graph.nodes.join(labels.groupBy("id").agg(F.max("label").alias("label")), "id", "left").withColumn("score", F.lit(mean))
    state = checkpoint_store(0, state)
    for round_no in range(1, rounds + 1):
        around = along_links(graph, state, F.coalesce(F.col("label").cast("double"), "score")).agg(F.sum("sent").alias("around"))
        score = (F.coalesce("around", F.lit(0.0)) + prior_links * mean) / (F.col("outdeg") + prior_links)
        state = checkpoint_store(round_no, state.drop("score").join(around, "id", "left").withColumn("score", score).drop("around"))
    return state.select("id", "label", "score")


def spam_verdicts(scores: DataFrame) -> DataFrame:
    """Judge the vertices without a label by their ``score``: ``id, spam_score, is_spam``.

    The line lies midway between the mean scores of vertices labelled 1 and 0.
    """
    mean = lambda label: F.avg(F.when(F.col("label") == label, F.col("score")))
    line = scores.agg(F.coalesce((mean(1) + mean(0)) / 2, F.lit(0.5)).alias("line"))
    judged = scores.where("label is null").crossJoin(F.broadcast(line))
    return judged.select("id", F.col("score").alias("spam_score"), (F.col("score") >= F.col("line")).alias("is_spam"))

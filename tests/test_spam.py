import random

from pyspark.sql import functions as F

from linkrank.operators import spam
from linkrank.operators.ranking import build_rank_graph, final_ranks, rank_rounds


def _auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_link_farm_is_learned(spark):
    rng = random.Random(11)
    # Made-up crawl: pages 1-60 form a link farm, pages 61-300 link mostly to
    # each other; two thirds of the pages carry a review label.
    spam_pages = range(1, 61)
    clean_pages = range(61, 301)
    edges = []
    for p in spam_pages:
        edges += [(p, rng.choice(spam_pages)) for _ in range(6)] + [(p, rng.choice(clean_pages))]
    for p in clean_pages:
        edges += [(p, rng.choice(clean_pages)) for _ in range(5)]
        if rng.random() < 0.1:
            edges.append((p, rng.choice(spam_pages)))
    labels = {p: (1 if p <= 60 else 0) for p in range(1, 301) if rng.random() < 0.67}
    nodes = spark.createDataFrame(
        [(p, labels.get(p)) for p in range(1, 301)], "node_id long, spam_label int"
    )
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    graph = build_rank_graph(edge_df, nodes.select(F.col("node_id").alias("id")))
    ranks = final_ranks(rank_rounds(graph, 10), graph)
    features = spam.page_features(edge_df, nodes, ranks, graph.vertex_count).checkpoint()

    held_out = {p for p in labels if rng.random() < 0.3}
    train = features.where(~F.col("node_id").isin(list(held_out)))
    model = spam.fit_spam_model(train)
    scored = spam.score_pages(model, features.where(F.col("node_id").isin(list(held_out)))).collect()
    auc = _auc([r.spam_score for r in scored], [labels[r.node_id] for r in scored])
    assert auc >= 0.8

"""Link-spam scoring from reviewed labels and link structure.

Features per page come from the link graph as grouped aggregates and
joins: degrees, distinct neighbours, self-links, reciprocal links, the
normalised rank, and the share of a page's in- and out-neighbours that
reviewers marked as spam (link farms link to one another). A page's own
label never enters its features. A logistic regression (Spark ML, trained
with distributed aggregation) is fitted on reviewed pages, with classes
weighted to balance the rare spam label, and scores every page.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_in_links",
    "log_out_links",
    "log_in_sources",
    "log_out_targets",
    "self_links",
    "reciprocal",
    "log_score",
    "spam_out_share",
    "spam_in_share",
    "clean_out_share",
    "clean_in_share",
]


def page_features(edges: DataFrame, web_nodes: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """One row per page: ``node_id, label`` (NULL when unreviewed) and the features."""
    labels = web_nodes.select(F.col("node_id").alias("id"), F.col("spam_label").alias("label"))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    nb_label = labels.select(F.col("id").alias("nb"), F.col("label").alias("nb_label"))

    def side(me: str, other: str, prefix: str) -> DataFrame:
        joined = pairs.join(nb_label, pairs[other] == nb_label.nb, "left")
        return joined.groupBy(F.col(me).alias("id")).agg(
            F.sum("n").alias(f"{prefix}_links"),
            F.count(F.lit(1)).alias(f"{prefix}_distinct"),
            F.sum(F.when(F.col(me) == F.col(other), F.col("n")).otherwise(0)).alias(f"{prefix}_self"),
            F.avg(F.when(F.col(me) == F.col(other), None).when(F.col("nb_label") == 1, 1.0).otherwise(0.0)).alias(f"spam_{prefix}_share"),
            F.avg(F.when(F.col(me) == F.col(other), None).when(F.col("nb_label") == 0, 1.0).otherwise(0.0)).alias(f"clean_{prefix}_share"),
        )

    out_side = side("src", "dst", "out")
    in_side = side("dst", "src", "in")
    forward = pairs.where(F.col("src") != F.col("dst")).select("src", "dst")
    mutual = (
        forward.join(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"])
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("reciprocal"))
    )
    zero = F.lit(0.0)
    return (
        labels.join(out_side, "id", "left")
        .join(in_side, "id", "left")
        .join(mutual, "id", "left")
        .join(ranks.select("id", "rank"), "id", "left")
        .select(
            F.col("id").alias("node_id"),
            "label",
            F.log1p(F.coalesce("in_links", F.lit(0))).alias("log_in_links"),
            F.log1p(F.coalesce("out_links", F.lit(0))).alias("log_out_links"),
            F.log1p(F.coalesce("in_distinct", F.lit(0))).alias("log_in_sources"),
            F.log1p(F.coalesce("out_distinct", F.lit(0))).alias("log_out_targets"),
            F.coalesce("out_self", F.lit(0)).cast("double").alias("self_links"),
            F.coalesce("reciprocal", F.lit(0)).cast("double").alias("reciprocal"),
            F.log(F.coalesce(F.col("rank"), F.lit(1.0 / n)) * F.lit(float(n))).alias("log_score"),
            F.coalesce("spam_out_share", zero).alias("spam_out_share"),
            F.coalesce("spam_in_share", zero).alias("spam_in_share"),
            F.coalesce("clean_out_share", zero).alias("clean_out_share"),
            F.coalesce("clean_in_share", zero).alias("clean_in_share"),
        )
    )


def _balanced(train: DataFrame) -> DataFrame:
    counts = train.agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col("label")).alias("spam")
    )
    return train.crossJoin(F.broadcast(counts)).withColumn(
        "weight",
        F.when(F.col("label") == 1, F.col("total") / (2.0 * F.col("spam"))).otherwise(
            F.col("total") / (2.0 * (F.col("total") - F.col("spam")))
        ),
    ).drop("total", "spam")


def fit_spam_model(features: DataFrame, seed: int = 7):
    """Fit the scaler and logistic regression on reviewed pages."""
    train = _balanced(
        features.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(train)


def score_pages(model, features: DataFrame) -> DataFrame:
    """``node_id, spam_score, is_spam`` for the given pages."""
    scored = model.transform(features)
    score = vector_to_array("probability").getItem(1)
    return scored.select("node_id", score.alias("spam_score"), (score >= 0.5).alias("is_spam"))

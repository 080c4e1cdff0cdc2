"""Hub and authority scores: good hubs link to good authorities, and the other way round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import check_rounds
from linkrank.operators.ranking import along_links, build_rank_graph, checkpoint_store


def _shares(scores: DataFrame, column: str) -> DataFrame:
    """Divide a column by its total; if that is 0, so are all its values."""
    total = scores.agg(F.sum(column).alias("total"))
    return scores.crossJoin(F.broadcast(total)).withColumn(column, F.coalesce(F.try_divide(column, "total"), F.lit(0.0))).drop("total")


def hub_authority_scores(edges: DataFrame, vertices: DataFrame | None = None, rounds: int = 10) -> DataFrame:
    """Score every vertex as a hub and as an authority: ``id, hub, authority``.

    Hubs start equal. In each round an authority gets the sum of the hubs that
    link to it, and a hub the sum of the authorities that it links to; then both are
    scaled to sum 1. Parallel edges each count, as do self-loops. Without edges
    all scores are 0. The edges are laid out twice, by source and by target, so
    a round moves only scores.
    """
    rounds = check_rounds(rounds)
    out = build_rank_graph(edges, vertices)
    back = build_rank_graph(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), vertices)
    score = F.coalesce("sum", F.lit(0.0))
    hubs = out.nodes.withColumn("hub", F.lit(1.0))
    authorities = back.nodes.withColumn("authority", F.lit(0.0))
    for round_no in range(1, rounds + 1):
        sums = along_links(out, hubs, F.col("hub")).agg(F.sum("sent").alias("sum"))
        authorities = back.nodes.join(sums, "id", "left").select("id", "outdeg", "fanout", score.alias("authority"))
        if round_no == rounds:
            authorities = checkpoint_store(round_no, _shares(authorities, "authority"))
        sums = along_links(back, authorities, F.col("authority")).agg(F.sum("sent").alias("sum"))
        hubs = checkpoint_store(round_no, out.nodes.join(sums, "id", "left").select("id", "outdeg", "fanout", score.alias("hub")))
        hubs = _shares(hubs, "hub")
    return hubs.select("id", "hub").join(authorities.select("id", "authority"), "id")

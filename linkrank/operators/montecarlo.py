"""Monte Carlo PageRank: rank estimated from simulated random-surfer walks.

``walks_per_vertex`` walks start at every vertex. At each step a walk ends
with probability ``1 - d``; otherwise it follows a uniformly chosen
out-edge, or jumps to a uniformly chosen vertex when its vertex has no
out-edge. A vertex's estimate is its share of all visits (starts
included), which converges to the PageRank vector with uniform teleport
and dangling rank spread over all vertices (Avrachenkov et al., "Monte
Carlo methods in PageRank computation", 2007, the complete-path method).
Estimates sum to 1.

Every walk runs until it ends; nothing is truncated. Choosing an out-edge
is an equi-join on a unique edge position: edges are numbered in source
order, so the edges of a source are the positions ``first .. first +
outdeg - 1`` and a walker draws one of them. Each edge row also holds the
positions of its target's own edges. Walkers are therefore counted per edge
they came by and never gathered per vertex, so a hub's walkers stay spread
over as many rows as links lead to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import check_damping
from linkrank.operators.ordering import with_row_position
from linkrank.sources.paths import checkpoint_root, new_job_folder
from linkrank.sources.tables import write_bucketed


def _store(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def monte_carlo_pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    walks_per_vertex: int = 16,
    damping: float = 0.85,
    seed: int = 0,
) -> DataFrame:
    """Estimated rank ``id, rank`` of every vertex from random walks."""
    d = check_damping(damping)
    if d >= 1.0:
        raise ValueError("walks need damping below 1 to end")
    spark = edges.sparkSession
    P = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))
    ends = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select(F.col("id").cast("bigint")))
    numbered = with_row_position(ends.distinct(), [F.col("id")], "vidx")
    n = numbered.count()
    if n == 0:
        return numbered.select("id", F.lit(0.0).alias("rank"))
    index = numbered.select("id", (F.col("vidx") - 1).alias("vidx"))

    src_idx = index.select(F.col("id").alias("src"), F.col("vidx").alias("s"))
    dst_idx = index.select(F.col("id").alias("dst"), F.col("vidx").alias("t"))
    positioned = with_row_position(
        e.join(src_idx, "src").join(dst_idx, "dst").select("s", "t"), [F.col("s")], "epos"
    )
    spans = positioned.groupBy("s").agg(
        F.min("epos").alias("first"), F.count(F.lit(1)).alias("outdeg")
    )
    work = new_job_folder(spark, "random-walks")
    index.select(F.col("vidx").alias("at")).join(spans.withColumnRenamed("s", "at"), "at", "left").select(
        "at", F.coalesce("first", F.lit(0)).alias("first"), F.coalesce("outdeg", F.lit(0)).alias("outdeg")
    ).write.parquet(f"{work}/nodes")
    # A walker arrives by an edge, or by a jump, which has a negative place.
    targets = spark.read.parquet(f"{work}/nodes")
    arrivals = positioned.select(F.col("epos").alias("place"), F.col("t").alias("at")).join(targets, "at")
    arrivals = arrivals.unionByName(targets.withColumn("place", -1 - F.col("at")))
    arrivals = write_bucketed(arrivals, f"{work}/arrivals", ["place"], P, "walk_arrivals")

    # Every stored walker is one visit.
    walkers = _store(targets.withColumn("walkers", F.lit(int(walks_per_vertex))))
    visits = walkers.select("at", "walkers")
    step = 0
    while not walkers.isEmpty():
        step += 1
        single = F.explode(F.sequence(F.lit(1), F.col("walkers").cast("int")))
        # Separate seeds: whether a walk goes on says nothing about where to.
        going = walkers.select("first", "outdeg", single).where(F.rand(seed * 7_919 + step + 500_009) < F.lit(d))
        draw = F.rand(seed * 1_000_003 + step)
        place = F.when(F.col("outdeg") > 0, F.col("first")).otherwise(-n) + F.floor(draw * F.when(F.col("outdeg") > 0, F.col("outdeg")).otherwise(n))
        counted = going.select(place.cast("bigint").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("walkers"))
        walkers = _store(counted.join(arrivals, "place").select("at", "first", "outdeg", "walkers"))
        visits = visits.unionByName(walkers.select("at", "walkers"))

    per_vertex = visits.groupBy("at").agg(F.sum("walkers").alias("visits"))
    total = per_vertex.agg(F.sum("visits").alias("total"))
    return (
        index.join(per_vertex, index.vidx == per_vertex.at, "left")
        .crossJoin(F.broadcast(total))
        .select("id", (F.coalesce("visits", F.lit(0)) / F.col("total")).alias("rank"))
    )

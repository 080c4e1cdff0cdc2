"""Structured Streaming over the link change feed.

The keyed tables here are kept by Spark's state store: a streaming
aggregation in ``update`` mode holds the current value of every key
(checkpointed, restartable, exactly once), and each micro-batch's updated
keys are appended by ``foreachBatch`` to ``<table>/batch=<id>/attempt=<uuid>``.
A batch with a complete attempt is skipped, so a restart that replays the
last batch neither loses nor repeats a change, and a partly written attempt
is left alone and ignored. Readers take the newest row per key from the
complete attempts.

The winning change of a pair is a ``max`` over ``(event_time, change_id)``,
so arrival order and the micro-batch split cannot change the result, and
late records are applied, never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.columns import MICROS_PER_HOUR, utc_hour_start
from linkrank.operators.quality import VALID_OPS, valid_op
from linkrank.sources.paths import is_complete, list_children

BatchWriter = Callable[[DataFrame, int], None]


def read_change_stream(
    spark: SparkSession,
    folder: str,
    schema,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Parquet files of the change feed in ``folder`` (optionally only those
    whose name matches ``file_glob``) as a stream of valid changes:
    ``change_id, src_id, dst_id, is_add, event_time, arrival_time``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    feed = reader.parquet(folder)
    return feed.where(F.col("dst_id").isNotNull() & valid_op().isin(*VALID_OPS)).select(
        "change_id",
        "src_id",
        "dst_id",
        (valid_op() == "add").alias("is_add"),
        "event_time",
        "arrival_time",
    )


def _batch_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id}"


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    for name in list_children(spark, batch_dir):
        if name.startswith("attempt=") and is_complete(spark, f"{batch_dir}/{name}"):
            return f"{batch_dir}/{name}"
    return None


def batch_written(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return _complete_attempt(spark, _batch_dir(table_dir, batch_id)) is not None


def append_batch_once(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a micro-batch's rows as a new attempt under ``batch=<id>``.

    A batch that Spark replays is written again, because its state is only
    committed if the batch is read. Readers take one complete attempt."""
    df.write.mode("errorifexists").parquet(f"{_batch_dir(table_dir, batch_id)}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of every complete batch, with its ``batch`` number (None if no
    batch is complete yet)."""
    paths = []
    for name in list_children(spark, table_dir):
        if name.startswith("batch="):
            done = _complete_attempt(spark, f"{table_dir.rstrip('/')}/{name}")
            if done:
                paths.append(done)
    if not paths:
        return None
    return spark.read.option("basePath", table_dir).parquet(*paths).drop("attempt")


def read_keyed_table(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key across the complete batches."""
    batches = read_batches(spark, table_dir)
    value_cols = [c for c in batches.columns if c not in (*keys, "batch")]
    newest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch")).alias("v")
    )
    return newest.select(*keys, *(F.col(f"v.{c}").alias(c) for c in value_cols))


def pair_winners(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: the winning change of every pair."""
    return changes.groupBy("src_id", "dst_id").agg(
        F.max(F.struct("event_time", "change_id", "is_add")).alias("w")
    ).select(
        "src_id",
        "dst_id",
        F.col("w.is_add").alias("present"),
        F.col("w.change_id").alias("last_change_id"),
        F.col("w.event_time").alias("last_event_time"),
    )


def link_upsert_writer(table_dir: str, counts_dir: str | None = None) -> BatchWriter:
    """``foreachBatch`` writer of the pair table and, optionally, of the
    per-target source counts.

    Counts are kept as signed deltas per batch: a pair that turns present
    adds one source to its target, one that turns absent removes one. The
    batch's pairs are written first and read back; their previous state comes
    from the earlier batches of the pair table, so a batch replayed after a
    failure between the two writes gives the same deltas.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch_once(batch, table_dir, batch_id)
        if counts_dir is not None and not batch_written(spark, counts_dir, batch_id):
            written = spark.read.parquet(_complete_attempt(spark, _batch_dir(table_dir, batch_id)))
            delta = _count_deltas(spark, table_dir, written, batch_id)
            append_batch_once(delta, counts_dir, batch_id)

    return write


def _count_deltas(spark: SparkSession, table_dir: str, updated: DataFrame, batch_id: int) -> DataFrame:
    earlier = read_batches(spark, table_dir)
    if earlier is not None:
        earlier = earlier.where(F.col("batch") < batch_id)
    new = updated.select("src_id", "dst_id", F.col("present").alias("now"))
    if earlier is not None:
        before = (
            earlier.join(new.select("src_id", "dst_id"), ["src_id", "dst_id"], "left_semi")
            .groupBy("src_id", "dst_id")
            .agg(F.max_by("present", "batch").alias("was"))
        )
        new = new.join(before, ["src_id", "dst_id"], "left")
    else:
        new = new.withColumn("was", F.lit(None).cast("boolean"))
    step = F.when(F.col("now") & ~F.coalesce("was", F.lit(False)), 1).when(
        ~F.col("now") & F.coalesce("was", F.lit(False)), -1
    )
    return (
        new.select("dst_id", step.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("dst_id")
        .agg(F.sum("d").cast("bigint").alias("delta"))
    )


def read_source_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Per target, the number of pairs currently present: ``dst_id, sources``."""
    deltas = read_batches(spark, counts_dir)
    return (
        deltas.groupBy("dst_id")
        .agg(F.sum("delta").alias("sources"))
        .where(F.col("sources") > 0)
    )


def start_link_upsert(
    changes: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    counts_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the pair table (and the per-target counts) current from a change stream."""
    writer = (
        pair_winners(changes)
        .writeStream.outputMode("update")
        .foreachBatch(link_upsert_writer(table_dir, counts_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hour_of(event_time: str | Column = "event_time") -> Column:
    return utc_hour_start(event_time)


def counted_changes(changes: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Changes with their hour and whether they count for it: a change counts
    when it arrives at most ``lateness_hours`` after its hour ends. The rule
    uses the record's own arrival time, so whether a change counts does not
    depend on how the feed is batched."""
    hour = hour_of("event_time")
    deadline = F.unix_micros(hour) + F.lit((1 + lateness_hours) * MICROS_PER_HOUR)
    return changes.withColumn("window_start", hour).withColumn(
        "counted", F.unix_micros("arrival_time") <= deadline
    )


def hourly_writer(table_dir: str, emitted_dir: str, lateness_hours: int = 2) -> BatchWriter:
    """``foreachBatch`` writer of the hourly counts.

    ``table_dir`` keeps every valid change once with its ``counted`` flag
    (re-delivered copies are dropped against the ids already kept, looking
    only at the hours the batch touches). An hour closes when the feed's
    arrival time passes its deadline; closed hours are appended once to
    ``emitted_dir``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not batch_written(spark, table_dir, batch_id):
            rows = batch.select(
                "window_start", "change_id", "is_add", "arrival_time", "counted"
            ).dropDuplicates(
                ["change_id"]
            )
            seen = read_batches(spark, table_dir)
            if seen is not None:
                hours = rows.select("window_start").distinct()
                earlier = seen.where(F.col("batch") < batch_id).join(hours, "window_start", "left_semi")
                rows = rows.join(earlier.select("window_start", "change_id"), ["window_start", "change_id"], "left_anti")
            append_batch_once(rows, table_dir, batch_id)
        if batch_written(spark, emitted_dir, batch_id):
            return
        counted = read_batches(spark, table_dir)
        if counted is None:
            return
        counted = counted.where(F.col("batch") <= batch_id)
        horizon = counted.agg(F.max("arrival_time").alias("horizon"))
        deadline = F.unix_micros("window_start") + F.lit((1 + lateness_hours) * MICROS_PER_HOUR)
        closed = (
            hourly_totals(counted)
            .crossJoin(F.broadcast(horizon))
            .where(deadline < F.unix_micros("horizon"))
            .drop("horizon")
        )
        done = read_batches(spark, emitted_dir)
        if done is not None:
            closed = closed.join(done.select("window_start"), "window_start", "left_anti")
        append_batch_once(closed, emitted_dir, batch_id)

    return write


def hourly_totals(counted: DataFrame) -> DataFrame:
    """``window_start, adds, removes`` over the changes that count."""
    return counted.where("counted").groupBy("window_start").agg(
        F.count_if(F.col("is_add")).alias("adds"),
        F.count_if(~F.col("is_add")).alias("removes"),
    )


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of every hour with a counted change, closed or not."""
    return hourly_totals(read_batches(spark, table_dir))


def start_hourly_counts(
    changes: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    emitted_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly ``adds, removes`` per event-time hour as the feed streams in."""
    emitted_dir = emitted_dir or f"{table_dir.rstrip('/')}-emitted"
    writer = (
        counted_changes(changes)
        .writeStream.foreachBatch(hourly_writer(table_dir, emitted_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_rank_refresh(
    changes: DataFrame,
    base: DataFrame,
    pages: DataFrame,
    work_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ranks current while changes stream in.

    After each micro-batch the edge set is ``base`` (``src_id, dst_id``
    pairs) merged with every change so far; it is ranked to its fixed point
    starting from the previous batch's ranks, and the ranks are written to
    ``<work_dir>/ranks/batch=<id>``. ``pages`` (``id``) are vertices even
    without links. A replayed batch whose ranks are written is skipped.
    """
    from linkrank.operators.ranking import build_rank_graph, rank_to_fixed_point

    work_dir = work_dir.rstrip("/")
    pairs_dir = f"{work_dir}/pairs"
    ranks_dir = f"{work_dir}/ranks"
    pair_writer = link_upsert_writer(pairs_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pair_writer(batch, batch_id)
        if batch_written(spark, ranks_dir, batch_id):
            return
        winners = read_keyed_table(spark, pairs_dir, ["src_id", "dst_id"])
        edges = (
            base.select("src_id", "dst_id", F.lit(True).alias("in_base"))
            .join(winners.select("src_id", "dst_id", "present"), ["src_id", "dst_id"], "full")
            .where(F.coalesce("present", "in_base"))
            .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
        )
        earlier = read_batches(spark, ranks_dir)
        start = None
        if earlier is not None:
            start = (
                earlier.where(F.col("batch") < batch_id)
                .groupBy("id")
                .agg(F.max_by("rank", "batch").alias("rank"))
            )
        graph = build_rank_graph(edges, pages)
        ranks, _ = rank_to_fixed_point(graph, damping=damping, tolerance=tolerance, start=start)
        append_batch_once(ranks, ranks_dir, batch_id)

    writer = (
        pair_winners(changes)
        .writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_ranks(spark: SparkSession, work_dir: str) -> DataFrame:
    """Ranks ``id, rank`` written after the newest complete batch."""
    ranks = read_batches(spark, f"{work_dir.rstrip('/')}/ranks")
    newest = ranks.agg(F.max("batch").alias("batch"))
    return ranks.join(newest, "batch").select("id", "rank")

"""Exact Jaccard self-join of texts on word runs, by skipping set relations.

Each text becomes the set of its distinct runs of five words. Texts with
equal sets are one set from the start. The join then works in three steps:

1. A filter drops every set that can have no partner: of the first part of
   a set's runs in hash order, a partner must share a known number. Runs
   shared within a batch are counted there, and only one witness travels,
   so a run's list holds at most one entry per batch.
2. The sets left are indexed by their rarest runs. A list is not paired
   with itself: its members are compared with one leading set at a
   time, and a set linked with it takes over its class as its own answer.
3. Only members of one list that are still in different classes are
   compared, and only within blocks of similar size, with the position of
   the shared run bounding what two sets can have in common.

All comparisons are exact; hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.sources.paths import new_job_folder
from llm.components import connected_components
from llm.words import SPACE_BYTES, lower_table, mix, run_hashes, text_chunks, word_hashes

# Two texts link when PERCENT * |union| <= 100 * |intersection|.
PERCENT = 75
RUN_WORDS = 5
LEAST_BUCKETS = 64
# How often a list's members are compared with a leader of another class.
LEADER_ROUNDS = 1
# Words of 64 bits that hold the parity of a set's runs by hash.
PARITY_WORDS = 8
# Texts whose whole sets are in memory together.
SHORT_BATCH = 500
# Runs before an indexed one that tell whether a pair has met already.
RECENT_RUNS = 8


def word_sets(column: pa.Array, run_words: int = RUN_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct word-run hashes of every text of a column."""
    table = lower_table(SPACE_BYTES)
    for _, data, starts in text_chunks(column):
        words, firsts = word_hashes(data, starts, table)
        for begin, end in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(run_hashes(words[begin:end], min(run_words, end - begin))) if end > begin else words[:0]


def _set_id(runs: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int((mix(runs).sum() * np.uint64(0x9E3779B97F4A7C15) + np.uint64(len(runs))).astype(np.int64)) if len(runs) else 0


def _needed(size, percent: int):
    """Fewest runs that a set of ``size`` runs shares with any partner."""
    return -(-size * percent // 100)


def _surplus(size):
    return np.maximum(1, size // 8)


def _sets_and_lists(run_words: int, percent: int, buckets: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, seen, heads, owners = [], [], {}, [], []
            for runs in word_sets(batch.column("text"), run_words):
                ids.append(_set_id(runs))
                sizes.append(len(runs))
                if len(runs) and ids[-1] not in seen:
                    seen[ids[-1]] = len(runs)
                    # A copy, since a slice would keep the whole set in memory.
                    heads.append(runs[: len(runs) - _needed(len(runs), percent) + int(_surplus(len(runs)))].copy())
                    owners.append(len(heads[-1]))
            id_type = batch.column("id").type
            yield _rows(len(ids), id_type, id=batch.column("id"), key=batch.column("key"), set_id=pa.array(ids, pa.int64()), n=pa.array(sizes, pa.int64()))
            if not heads:
                continue
            sets = np.fromiter(seen, dtype=np.int64, count=len(seen))
            runs, owner = np.concatenate(heads), np.repeat(np.arange(len(sets), dtype=np.int32), owners)
            del heads
            order = np.argsort(runs, kind="stable")
            runs, owner = runs[order], owner[order]
            starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
            lengths = np.diff(np.r_[starts, len(runs)])
            local = np.bincount(owner[np.repeat(lengths > 1, lengths)], minlength=len(sets))
            yield _rows(int((local > 0).sum()), id_type, set_id=pa.array(sets[local > 0]), n=pa.array(np.fromiter(seen.values(), np.int64)[local > 0]), found=pa.array(local[local > 0]))
            # One entry per run travels; owner 0 is a witness of several sets.
            runs, holder = runs[starts], np.where(lengths > 1, 0, sets[owner[starts]])
            del owner, starts, lengths
            bucket = (mix(runs) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((holder, bucket))
            runs, holder, bucket = runs[order].astype(np.uint32), holder[order], bucket[order]
            del order
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            filled = np.flatnonzero(np.diff(edges))
            packs = []
            for b in filled:
                part = holder[edges[b] : edges[b + 1]]
                first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                packs.append((runs[edges[b] : edges[b + 1]].tobytes(), part[first].tobytes(), np.diff(np.r_[first, len(part)]).astype(np.uint32).tobytes()))
            yield _rows(len(filled), id_type, bucket=pa.array(filled.astype(np.int32)), runs=pa.array([p[0] for p in packs], pa.binary()), holders=pa.array([p[1] for p in packs], pa.binary()), counts=pa.array([p[2] for p in packs], pa.binary()))

    return scan


_LIST_FIELDS = [("set_id", pa.int64()), ("n", pa.int64()), ("found", pa.int64()), ("bucket", pa.int32()), ("runs", pa.binary()), ("holders", pa.binary()), ("counts", pa.binary())]


def _rows(length: int, id_type: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of the scan's output; columns that are not given are null."""
    fields = [("id", id_type), ("key", pa.int64()), *_LIST_FIELDS]
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(length, kind)) for name, kind in fields], names=[name for name, _ in fields])


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, for every set of one bucket, the runs that another set holds too."""
    runs, holders = [], []
    for batch in batches:
        for r, h, c in zip(*(batch.column(k).to_pylist() for k in ("runs", "holders", "counts")), strict=True):
            runs.append(np.frombuffer(r, np.uint32))
            holders.append(np.repeat(np.frombuffer(h, np.int64), np.frombuffer(c, np.uint32)))
    run, holder = np.concatenate(runs), np.concatenate(holders)
    order = np.lexsort((holder, run))
    run, holder = run[order], holder[order]
    new_run = np.r_[True, run[1:] != run[:-1]]
    fresh = new_run | np.r_[True, holder[1:] != holder[:-1]]
    witness = np.zeros(len(run), dtype=np.int64)
    witness[holder == 0] = 2
    group = np.cumsum(new_run) - 1
    weight = np.bincount(group, weights=fresh + witness)
    shared = holder[fresh & (weight[group] > 1) & (holder != 0)]
    sets, found = np.unique(shared, return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(found)], names=["set_id", "found"])


def _short_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches whose rows grow a lot in a scan, so that little of them is in memory at a time."""
    for batch in batches:
        for start in range(0, len(batch), SHORT_BATCH):
            yield batch.slice(start, SHORT_BATCH)


def _tokens(run_words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short_batches(batches):
            sets = [runs.view(np.int64) for runs in word_sets(batch.column("text"), run_words)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
            parity = [np.packbits(np.bincount(runs & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1).view(np.int64) for runs in sets]
            columns = [batch.column("set_id"), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(parity, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "runs", "parity"])

    return scan


def similar_texts(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", run_words: int = RUN_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group texts that are linked by shared word runs.

    Two texts link when their sets' Jaccard similarity is ``percent`` / 100
    or more. Returns one row per input row: the id column, ``n_shingles``
    (the set's size) and ``component_id`` (the smallest id reachable over
    links, itself included).

    A text of fewer than ``run_words`` words has its whole word sequence as
    its only run. A null, empty or blank text has the empty set and links
    with nothing, not even with another blank. Repeated rows each get a row.
    A null id is ignored as a component's smallest id. An empty table gives
    an empty result; other columns are not read.

    ``spark.sql.shuffle.partitions`` sets how many buckets the filter uses.
    Intermediate tables go to a new folder below ``spark.checkpoint.dir``.
    """
    spark = texts.sparkSession
    folder = new_job_folder(spark, "similar-texts")
    buckets = max(LEAST_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    source = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source = source.withColumn("key", F.xxhash64("text"))
    id_type = source.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL("key long, set_id long, n long, found long, bucket int, runs binary, holders binary, counts binary").fields])
    source.mapInArrow(_sets_and_lists(run_words, percent, buckets), schema).write.parquet(f"{folder}/scan")
    scan = spark.read.schema(schema).parquet(f"{folder}/scan")
    rows = scan.where("key is not null").select("id", "key", "set_id", "n")

    # Step 1: sets that may have a partner.
    within = scan.where("found is not null").groupBy("set_id").agg(F.max("found").alias("found"))
    across = (
        scan.where("bucket is not null").select("bucket", "runs", "holders", "counts")
        .groupBy("bucket").applyInArrow(lambda table: _one_table(_shared_runs(table.to_batches())), "set_id long, found long")
        .groupBy("set_id").agg(F.sum("found").alias("found"))
    )
    found = within.unionByName(across).groupBy("set_id").agg(F.sum("found").alias("found"))
    first = rows.where("n > 0").groupBy("set_id").agg(F.min(F.struct("id", "key")).alias("first"), F.first("n").alias("n"))
    least = F.greatest(F.lit(1), F.expr(f"int(ceil(n * {percent} / 100)) div 8"))
    kept = first.join(found, "set_id").where(F.col("found") >= least).select("set_id", "n", "first.id", "first.key")
    chosen = source.join(kept, source["id"].eqNullSafe(kept["id"]) & (source["key"] == kept["key"])).select("set_id", "text")
    chosen.mapInArrow(_tokens(run_words), "set_id long, runs array<long>, parity array<long>").dropDuplicates(["set_id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").withColumn("n", F.size("runs"))

    links = _links(sets, folder, percent)
    linked = connected_components(links).select(F.col("node").alias("set_id"), "component")
    # Step 4: the smallest id of each class, over all texts of its sets.
    of_set = rows.where("n > 0").groupBy("set_id").agg(F.min("id").alias("low"))
    of_set = of_set.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lows = of_set.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = of_set.join(lows, "component").select("set_id", "component_id")
    return rows.join(classes, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def _one_table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(list(batches))


def _links(sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """All links between sets of different classes, and enough links within each class."""
    spark = sets.sparkSession
    runs = sets.select("set_id", F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (
        runs.join(shared, "run").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("df", "run"))).alias("rarest"))
        .join(sets.select("set_id", "n", "parity"), "set_id")
    )
    # Runs that no other set has come first in rarity order and take up places.
    alone = F.col("n") - F.size("rarest")
    places = F.col("n") - F.expr(f"int(ceil(n * {percent} / 100))") + 1 - alone
    recent = lambda i: F.filter(F.array(*(F.get("rarest", i - back)["run"] for back in range(1, RECENT_RUNS + 1))), lambda run: run.isNotNull())
    entries = F.transform(F.slice("rarest", F.lit(1), places), lambda entry, i: F.struct(entry["run"].alias("run"), recent(i).alias("recent")))
    ranked.where(places > 0).select("set_id", "n", "parity", alone.alias("alone"), F.posexplode(entries).alias("place", "entry")).select(
        "set_id", "n", "parity", "alone", "place", "entry.run", "entry.recent", ((F.col("n") - F.col("alone")) * (100 + percent) >= 2 * percent * F.col("n")).alias("rich")
    ).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    # Two sets of one size share 2t / (1 + t) of their runs to link, and the larger of
    # two needs less. So one of any pair is rich: it has that many runs in common with others.
    near = spark.createDataFrame([], "a long, b long, linked boolean")
    classes = spark.createDataFrame([], "set_id long, component long")
    plain = index
    for turn in range(LEADER_ROUNDS):
        index = plain.join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        leaders = index.where("rich").groupBy("run").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "component"), "component", "set_id", "n")).alias("leader"))
        pairs = (
            index.join(leaders, "run").where(f"component <> leader.component and 100 * least(n, leader.n) >= {percent} * greatest(n, leader.n)")
            .select(F.greatest("set_id", "leader.set_id").alias("a"), F.least("set_id", "leader.set_id").alias("b")).distinct()
        )
        _compared(pairs.join(near, ["a", "b"], "left_anti"), sets, percent).write.parquet(f"{folder}/near/turn={turn}")
        near = spark.read.schema("a long, b long, linked boolean").parquet(f"{folder}/near")
        classes = connected_components(near.where("linked").select("a", "b")).withColumnRenamed("node", "set_id")

    index = plain.join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = index.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("run")
    # Sizes within the threshold lie in the same or in neighbouring blocks.
    block = F.floor(F.log("n") / float(np.log(100 / percent))).cast("int")
    members = index.join(mixed, "run", "left_semi").withColumn("block", block)
    others = members.select("run", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "parity", "alone", "place", "recent", "component", "rich")), F.explode(F.expr("array(block - 1, block, block + 1)")).alias("block"))
    most = "least(place, other_place) + least(n - alone - place, other_n - other_alone - other_place)"
    # Bits that differ are runs that only one of the two sets has.
    apart = " + ".join(f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS))
    far = (
        members.where("rich").join(others, ["run", "block"])
        .where("component <> other_component and (not other_rich or set_id > other_set_id)")
        .where(f"100 * least(n, other_n) >= {percent} * greatest(n, other_n) and (100 + {percent}) * ({most}) >= {percent} * (n + other_n)")
        .where(f"(100 + {percent}) * ({apart}) <= (100 - {percent}) * (n + other_n)")
        .where("not arrays_overlap(recent, other_recent)")  # the pair has met at an earlier run
        .select(F.greatest("set_id", "other_set_id").alias("a"), F.least("set_id", "other_set_id").alias("b")).distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    _compared(far, sets, percent).write.parquet(f"{folder}/far")
    return near.select("a", "b", "linked").unionByName(spark.read.parquet(f"{folder}/far")).where("linked").select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("set_id").alias("a"), F.col("runs").alias("runs_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("runs").alias("runs_b"))
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - common
    return pairs.join(left, "a").join(right, "b").select("a", "b", (100 * common >= percent * union).alias("linked"))

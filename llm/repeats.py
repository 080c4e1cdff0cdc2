"""Remove long byte strings that occur more than once, by hashes of growing lengths.

A suffix array orders positions by the strings that start there. To find
repeats of ``length`` bytes it need not be complete: positions get names for
the strings that start there, the names are compared for growing lengths,
and a position is out as soon as its name is unique. Here the names are
64-bit hashes, so texts are read again instead of exchanging ranks.

* First, each window of ``length`` bytes is represented by one anchor, chosen
  by content: the same window has the same anchor wherever it stands. An
  anchor's own 100 bytes tell whether its windows can have a twin.
* Runs of windows that share an anchor are compared as a whole, then in
  blocks of 16, then one by one. A run whose whole string occurs twice is
  settled at once, and only one of its copies goes on, as a partner.

So long repeats cost a few rows each, and single positions are compared only
near the ends of a repeat. Groups are counted, never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.sources.paths import new_job_folder
from llm.words import piece_hashes, spread, text_chunks

ANCHOR_BYTES = 100
BLOCK = 16
# Buckets of row keys; the set of buckets in use is broadcast and cannot outgrow this.
KEY_BUCKETS = 1 << 20

_RUN = "key long, core long, full long, first long, last long, anchor long"


def _runs(batch_keys: np.ndarray, core, full, first, last, anchor) -> pa.RecordBatch:
    columns = [batch_keys, core.view(np.int64), full.view(np.int64), first, last, anchor]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "core", "full", "first", "last", "anchor"])


def anchored_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share an anchor: first, last and anchor position."""
    width = length - ANCHOR_BYTES + 1
    begin, size = starts[:-1], np.diff(starts) - length + 1
    windows = spread(begin[size > 0], size[size > 0])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3
    n = len(data) - ANCHOR_BYTES + 1
    places = np.arange(n)
    bits = np.uint64(n.bit_length())
    names = (piece_hashes(data, places, places + ANCHOR_BYTES - 1) >> bits << bits) | places.astype(np.uint64)
    # Sliding minimum: of each block's tail and the next block's head.
    padded = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = names
    blocks = padded.reshape(-1, width)
    heads = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(tails[windows], heads[windows + width - 1])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    cut = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)])
    return windows[cut], windows[np.r_[cut[1:] - 1, len(windows) - 1]], anchor[cut]


def _first_runs(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, data, starts in text_chunks(batch.column("text")):
                first, last, anchor = anchored_runs(data, starts, length)
                if len(first):
                    text = np.searchsorted(starts, first, side="right") - 1
                    base = starts[text]
                    yield _runs(keys[row + text], piece_hashes(data, anchor, anchor + ANCHOR_BYTES - 1), piece_hashes(data, first, last + length - 1), first - base, last - base, anchor - base)

    return scan


def _in_blocks(first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut runs into blocks at multiples of ``BLOCK`` bytes before the anchor."""
    low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
    count = high - low + 1
    run, block = np.repeat(np.arange(len(first)), count), spread(low, count)
    end = anchor[run] - block * BLOCK
    return np.maximum(first[run], end - BLOCK + 1), np.minimum(last[run], end), anchor[run], end


def _finer_runs(length: int, single: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            offsets, fields = runs.offsets.to_numpy(), runs.flatten()
            parts = []
            for row, data, starts in text_chunks(batch.column("text")):
                rows = slice(offsets[row] - offsets[0], offsets[row + len(starts) - 1] - offsets[0])
                text = np.repeat(np.arange(len(starts) - 1), np.diff(offsets[row : row + len(starts)]))
                first, last, anchor = (fields.field(k).to_numpy()[rows] + starts[text] for k in range(3))
                if single:
                    which = np.repeat(np.arange(len(first)), last - first + 1)
                    first = last = spread(first, last - first + 1)
                    anchor = anchor[which]
                    core = full = piece_hashes(data, first, first + length - 1)
                else:
                    first, last, anchor, end = _in_blocks(first, last, anchor)
                    core = piece_hashes(data, end, end - BLOCK + length)
                    full = piece_hashes(data, first, last + length - 1)
                text = np.searchsorted(starts, first, side="right") - 1
                parts.append(_runs(batch.column("key").to_numpy()[row + text], core, full, first - starts[text], last - starts[text], anchor - starts[text]))
            yield from parts

    return scan


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose whole string occurs twice, and those that need a closer look."""
    # Counts are stored first: only then can Spark split a very frequent core over several tasks.
    shared = runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core").checkpoint()
    runs = runs.join(shared, "core").checkpoint()
    kinds = runs.groupBy("core", "full").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "anchor")).alias("one")).checkpoint()
    twice = runs.join(kinds.where("n > 1").select("core", "full"), ["core", "full"]).select("key", "first", "last")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return twice, kinds.join(mixed, "core").select("one.*")


def _split(texts: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that may have a key among ``keys``, and texts that have none.

    Spares most texts the shuffle of the join that follows.
    """
    bucket = F.pmod(F.col("key"), F.lit(KEY_BUCKETS)).cast("int")
    used = F.broadcast(keys.select(bucket.alias("bucket")).distinct())
    texts = texts.withColumn("bucket", bucket)
    return texts.join(used, "bucket", "left_semi").drop("bucket"), texts.join(used, "bucket", "left_anti").drop("bucket")


def _grouped(runs: DataFrame, *fields: str) -> DataFrame:
    """All runs of a text side by side; there are never more than it has bytes."""
    return runs.groupBy("key").agg(F.collect_list(F.struct(*fields)).alias("runs"))


def _cleaned(length: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                data = text.as_py() or b""
                if not runs:
                    rows.append((data, len(data), 0, 0))
                    continue
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, [r["first"] for r in runs], 1)
                np.add.at(change, [r["last"] + length for r in runs], -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
            kept, *counts = zip(*rows, strict=True) if rows else ((), (), (), ())
            digests = pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in counts), digests, pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return scan


def remove_repeats(texts: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that occurs again.

    Occurrences may overlap and may lie in the same text or another one, but
    never cross texts. All are judged on the input and all are removed.
    Returns one row per row: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (the
    remaining bytes; a cut may fall inside a character).

    Texts are UTF-8 bytes; null is empty, and a text shorter than ``length``
    keeps everything. Repeated rows remove each other. An empty table gives
    an empty result. ``length`` must be at least twice ``ANCHOR_BYTES``.
    """
    spark = texts.sparkSession
    folder = new_job_folder(spark, "repeats")
    source = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    source = source.withColumn("key", F.xxhash64("id", "text"))
    source.select("key", "text").where(F.octet_length("text") >= length).mapInArrow(_first_runs(length), _RUN).write.parquet(f"{folder}/anchors")
    twice, closer = _settle(spark.read.parquet(f"{folder}/anchors"))
    twice.write.parquet(f"{folder}/found/step=0")
    for step, single in enumerate((False, True), start=1):
        closer = closer.checkpoint()
        near, _ = _split(source.select("key", "text"), closer)
        joined = near.join(_grouped(closer, "first", "last", "anchor"), "key").select("key", "text", "runs")
        joined.mapInArrow(_finer_runs(length, single), _RUN).write.parquet(f"{folder}/runs-{step}")
        twice, closer = _settle(spark.read.parquet(f"{folder}/runs-{step}"))
        twice.write.parquet(f"{folder}/found/step={step}")

    found = spark.read.schema("key long, first long, last long").parquet(f"{folder}/found")
    touched, whole = _split(source, found)
    spans = _grouped(found, "first", "last")
    touched = touched.join(spans, "key", "left").select("id", "text", "runs")
    whole = whole.select("id", "text", F.lit(None).cast("array<struct<first:bigint,last:bigint>>").alias("runs"))
    schema = T.StructType([source.schema["id"], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").fields])
    return touched.unionByName(whole).mapInArrow(_cleaned(length), schema).withColumnRenamed("id", id_column)

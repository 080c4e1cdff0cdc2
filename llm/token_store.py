"""Token ids of a table of texts, stored compressed in id order.

A store is a folder of two Parquet tables: ``frequencies`` holds the shared
frequency table, and each row of ``blocks`` is an independent block of whole
documents, with checkpoints and a checksum (see ``llm.rans``). Blocks are
ordered by ``part`` and ``place``. Any task can decode any block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.sources.paths import new_job_folder
from llm.rans import FrequencyTable, checksum, decode_block, encode_block
from llm.token_ids import piece_encoder

# A block closes with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18

_BLOCK = "part int, place long, lanes int, length long, states binary, words binary, mark_words binary, mark_states binary, crc32 long, doc_lengths array<long>"


def _tokenised(tokenizer_file: str, end_id: int | None, wide: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = piece_encoder(tokenizer_file), 0
        for batch in batches:
            ids = [x.astype("<u4" if wide else "<u2").tobytes() for x in encoder.encode(batch.column("text"), end_id)]
            places = pa.array(np.arange(place, place + len(ids)))
            place += len(ids)
            yield pa.RecordBatch.from_arrays([batch.column("part"), places, batch.column("id"), pa.array(ids, pa.binary())], names=["part", "place", "id", "ids"])

    return scan


def _counted(kind: str, vocabulary: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=kind), minlength=vocabulary)
        tokens = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], names=["token", "n"])

    return scan


def _blocked(kind: str, table: FrequencyTable):
    def block(part: int, place: int, names: list, ids: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        row = {"part": part, "place": place} | encode_block(np.concatenate(ids), table) | {"doc_lengths": [len(x) for x in ids]}
        types = {"part": pa.int32(), "lanes": pa.int32(), "doc_lengths": pa.list_(pa.int64())}
        columns = {k: pa.array([v], types.get(k)) for k, v in row.items()} | {"doc_ids": pa.array([names], pa.list_(id_type))}
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, names, ids, size, id_type = None, 0, [], [], 0, None
        for batch in batches:
            id_type = batch.column("id").type
            for p, place, name, raw in zip(*(batch.column(k).to_pylist() for k in ("part", "place", "id", "ids")), strict=True):
                if ids and (p != part or size >= BLOCK_IDS or place != first + len(ids)):
                    yield block(part, first, names, ids, id_type)
                    names, ids, size = [], [], 0
                if not ids:
                    part, first = p, place
                names.append(name)
                ids.append(np.frombuffer(raw, dtype=kind))
                size += len(ids[-1])
        if ids:
            yield block(part, first, names, ids, id_type)

    return scan


def write_token_store(texts: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise every text whole and store the ids in ascending id order.

    ``end_id`` closes every document, so that none is empty; it has to be in
    the tokenizer's vocabulary. A null or empty text has only that id. Null
    ids come first, and rows that share an id are ordered by their text's
    hash. An empty table gives an empty store. Other columns are not stored.
    The tokenizer's file must be readable on every executor.
    """
    spark = texts.sparkSession
    vocabulary = piece_encoder(tokenizer_file).vocabulary
    wide = vocabulary > 1 << 16
    kind = "<u4" if wide else "<u2"
    source = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(parts, F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text"))
    id_field = T.StructField("id", source.schema["id"].dataType)
    schema = T.StructType([*T.StructType.fromDDL("part int, place long").fields, id_field, *T.StructType.fromDDL("ids binary").fields])
    ids_path = f"{new_job_folder(spark, 'token-ids')}/ids"
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_tokenised(tokenizer_file, end_id, wide), schema).write.option("compression", "zstd").parquet(ids_path)
    ids = spark.read.schema(schema).parquet(ids_path)

    counted = ids.select("ids").mapInArrow(_counted(kind, vocabulary), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, dtype=np.int64)
    for token, n in counted.collect():  # at most one row per token of the vocabulary
        counts[token] = n
    counts[end_id] = max(1, counts[end_id])
    table = FrequencyTable.from_counts(counts)
    spark.createDataFrame([(table.bits, table.frequencies.astype(int).tolist())], "bits int, frequencies array<long>").write.parquet(f"{path}/frequencies")
    block_schema = T.StructType([*T.StructType.fromDDL(_BLOCK).fields, T.StructField("doc_ids", T.ArrayType(id_field.dataType))])
    ids.mapInArrow(_blocked(kind, table), block_schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    bits, frequencies = spark.read.parquet(f"{path}/frequencies").first()
    return FrequencyTable(np.array(frequencies), bits)


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True, id_column: str = "doc_id") -> DataFrame:
    """Decode a store, one row per document.

    Returns the id column, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, unless left out, ``ids``.
    """
    table = read_frequencies(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row, table)
                ends = np.cumsum(row["doc_lengths"])
                docs = [ids[a:b] for a, b in zip(ends - row["doc_lengths"], ends, strict=True)]
                n = len(docs)
                columns = {
                    "id": pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    "part": pa.array([row["part"]] * n, pa.int32()), "place": pa.array([row["place"]] * n, pa.int64()),
                    "before": pa.array(ends - row["doc_lengths"]), "n_tokens": pa.array(row["doc_lengths"], pa.int64()),
                    "ids_crc32": pa.array([checksum(x) for x in docs], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in docs], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    more = ", ids array<int>" if with_ids else ""
    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL(f"part int, place long, before long, n_tokens long, ids_crc32 long{more}").fields])
    decoded = blocks.mapInArrow(scan, schema)
    # Ids before a block: those of earlier parts, then of earlier blocks of its part.
    sizes = blocks.select("part", "place", "length")
    parts = sizes.groupBy("part").agg(F.sum("length").alias("length"))
    before_part = F.coalesce(F.sum("length").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before_block = F.coalesce(F.sum("length").over(Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.withColumn("in_part", before_block).join(parts.select("part", before_part.alias("to_part")), "part")
    offsets = offsets.select("part", "place", (F.col("in_part") + F.col("to_part")).alias("offset"))
    joined = decoded.join(offsets, ["part", "place"])
    kept = ["n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    return joined.select(F.col("id").alias(id_column), (F.col("offset") + F.col("before")).alias("start"), *kept)

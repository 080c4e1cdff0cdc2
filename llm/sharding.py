"""Even shards from a hash ring with virtual nodes and bounded loads.

Texts are keyed by their content, so copies stay together. The ring's keys
are gathered into cells, a fixed number of narrow arcs. Each cell goes to the
first shard clockwise that has room, where a shard's room is a little more
than an equal part of all bytes. Only the cells' sizes reach the driver.

Texts whose copies fill a good part of a shard are placed first, each as one
unit and the largest first. Only if no shard has room for all copies of a text
are they spread over the ring by their ids instead.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
VIRTUAL_NODES = 256
# A shard holds at most this much more than an equal part.
HEADROOM = 0.0005
# A text whose copies fill more than this part of a shard is placed on its own, not with its cell.
OWN_UNIT = 0.05
_RING = 1 << 32


def _point(name: str) -> int:
    import zlib

    return zlib.crc32(name.encode()) * 2654435761 % _RING


class Ring:
    """Shards with virtual nodes on a ring, and how full each is."""

    def __init__(self, shards: int, total: float, headroom: float = HEADROOM, virtual_nodes: int = VIRTUAL_NODES):
        self.nodes = sorted((_point(f"{shard}/{node}"), shard) for shard in range(shards) for node in range(virtual_nodes))
        self.points = [p for p, _ in self.nodes]
        self.room = (1 + headroom) * total / shards
        self.loads = np.zeros(shards)

    def place(self, cell: int, size: float) -> int | None:
        """Put a unit into the first shard clockwise of the cell that has room, if any has."""
        at = bisect_left(self.points, (cell * _RING) // CELLS)
        walk = (self.nodes[(at + k) % len(self.nodes)][1] for k in range(len(self.nodes)))
        shard = next((s for s in walk if self.loads[s] + size <= self.room), None)
        if shard is not None:
            self.loads[shard] += size
        return shard

    def place_cells(self, sizes: np.ndarray) -> np.ndarray:
        """The shard of every cell, given the cells' sizes.

        Large cells choose first, so small ones fill the gaps. A cell that
        finds every shard full, because it is larger than the room left
        anywhere, goes to the emptiest.
        """
        placed = np.zeros(len(sizes), dtype=np.int64)
        for cell in np.argsort(-sizes, kind="stable"):
            shard = self.place(int(cell), sizes[cell])
            if shard is None:
                shard = int(np.argmin(self.loads))
                self.loads[shard] += sizes[cell]
            placed[cell] = shard
        return placed


def shard_texts(texts: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text", headroom: float = HEADROOM) -> DataFrame:
    """Assign every row a shard of nearly equal bytes and a place in it.

    Returns the id column, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard, in no
    order of meaning). Rows with equal texts share a shard unless no shard
    has room for them all. A null text has no bytes and the checksum 0; nulls and
    empty texts count as equal. Repeated rows and null ids each get a slot.
    An empty table gives an empty result. Other columns are not read.
    """
    spark = texts.sparkSession
    body = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = texts.select(F.col(id_column).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("key")).checkpoint()
    total = rows.agg(F.sum("size"), F.count("*")).first()
    ring = Ring(shards, total[0] or 0, headroom)
    # Fewer than shards / OWN_UNIT texts can pass the limit.
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > OWN_UNIT * (total[0] or 0) / shards).collect()
    units = [(r["key"], ring.place(r["key"] % CELLS, r["bytes"])) for r in sorted(large, key=lambda r: (-r["bytes"], r["key"]))]
    units = spark.createDataFrame(units, "key long, unit_shard int").withColumn("large", F.lit(True))
    rows = rows.join(F.broadcast(units), "key", "left")
    own = F.when(F.col("large"), F.xxhash64("key", "id")).otherwise(F.col("key"))
    rows = rows.withColumn("cell", F.pmod(own, F.lit(CELLS)).cast("int"))
    sizes = np.zeros(CELLS)
    for cell, size in rows.where("unit_shard is null").groupBy("cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    placed = ring.place_cells(sizes)
    where = spark.createDataFrame(pd.DataFrame({"cell": np.arange(CELLS, dtype=np.int32), "cell_shard": placed.astype(np.int32)}))
    rows = rows.join(F.broadcast(where), "cell").withColumn("shard", F.coalesce("unit_shard", "cell_shard"))

    # Slots: number the rows within small runs, then add the sizes of earlier runs.
    runs = max(1, (total[1] or 0) // 2000)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("id", "key"), F.lit(runs)))
    counts = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("shard", "run", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "key")) - 1
    return rows.withColumn("number", number).join(counts, ["shard", "run"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("before") + F.col("number")).alias("slot")
    )

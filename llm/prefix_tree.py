"""The tree of all openings that conversations share.

Each distinct opening is a node, and its parent is the opening one turn
shorter. Nodes are counted by name on Spark and dealt into shards of whole
subtrees. Within a shard a minimal perfect hash gives every node a slot in flat
arrays, and totals flow from the deepest level up through the parents' slots.

An opening that very many conversations share can't be a shard's subtree. Such
busy nodes form the top of the tree, which is added up after the rest. With
``C`` conversations, subtrees have at most ``sqrt(C)`` of them, so there are at
most ``sqrt(C)`` busy nodes of any one depth. Very long conversations are cut
into bands of ``BAND`` turns, added up one after the other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.perfect_hash import SlotTable
from llm.turns import openings

BAND = 10_000
SHARD_NODES = 4096
# Ids put together as text at a time, to hash long lists piece by piece.
LIST_PART = 50_000

_NODE = ["conv_id", "depth", "high", "low", "parent_high", "parent_low", "n_convs", "chars"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _add_up(shard: pa.Table) -> pa.Table:
    """Totals of each node's subtree; the rows come with what other shards pass up."""
    column = {name: shard.column(name).to_numpy() for name in [*_NODE[:4], "n_convs", "chars", *_TOTALS]}
    parent = {name: shard.column(name).fill_null(0).to_numpy() for name in ("parent_high", "parent_low")}
    table = SlotTable(column["high"], column["low"])
    own = table.slots(column["high"], column["low"])
    above = np.where(column["depth"] > 0, table.slots(parent["parent_high"], parent["parent_low"]), -1)

    n = len(own)
    depth, parent_slot, conv = (np.empty(n, np.int64) for _ in range(3))
    children, leaves, saved = (np.empty(n, np.int64) for _ in range(3))
    depth[own], parent_slot[own], conv[own] = column["depth"], above, column["conv_id"]
    children[own], leaves[own] = column["n_children"], column["n_leaves"]
    saved[own] = column["saved_tokens"] + (column["n_convs"] - 1) * column["chars"]
    np.add.at(children, parent_slot[parent_slot >= 0], 1)
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent_slot[level] >= 0]
        np.add.at(leaves, parent_slot[level], leaves[level])
        np.add.at(saved, parent_slot[level], saved[level])

    result = shard.select([*_NODE])
    for name, values in zip(_TOTALS, (children, leaves, saved), strict=True):
        result = result.append_column(name, pa.array(values[own]))
    return result.append_column("parent_conv_id", pa.array(conv[above], mask=above < 0))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node as text, in parts of bounded size."""
    for batch in batches:
        high, low, ids = (batch.column(k).to_numpy() for k in range(3))
        if not len(ids):
            continue
        at = np.arange(len(ids))
        new = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        first = np.flatnonzero(new | ((at - np.maximum.accumulate(np.where(new, at, 0))) % LIST_PART == 0))
        text = ids.astype(str)
        parts = [",".join(text[a:b]) for a, b in zip(first, [*first[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(high[first]), pa.array(low[first]), pa.array(ids[first]), pa.array(parts)], names=["high", "low", "first", "part"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the parts of each node's list, which arrive in order."""
    name, state = None, None

    def done(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["high", "low", "ends_sha256"])

    for batch in batches:
        found = []
        for high, low, part in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "part")), strict=True):
            if (high, low) == name:
                state.update(b",")
            else:
                if name is not None:
                    found.append((*name, state.hexdigest()))
                name, state = (high, low), hashlib.sha256()
            state.update(part.encode())
        if found:
            yield done(found)
    if name is not None:
        yield done([(*name, state.hexdigest())])


def _end_digests(rows: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each node."""
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "high", "low")).alias("last"))
    ids = last.select("last.high", "last.low", "conv_id").sort("high", "low", "conv_id")
    parts = ids.mapInArrow(_listed, "high long, low long, first long, part string")
    return parts.repartition("high", "low").sortWithinPartitions("high", "low", "first").mapInArrow(_hashed, "high long, low long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, with its subtree's totals.

    ``conversations`` has ``conv_id, turn, role, text``, one row per turn.
    ``ids`` names in ``conv_id`` all conversations, if some have no turns.
    Returns one row per node:

    * ``conv_id``: the smallest id of the conversations that start with it,
      ``depth``: its number of turns, ``parent_conv_id``: its parent's ``conv_id``
    * ``n_convs``: conversations that start with it, ``n_children``
    * ``n_leaves``: nodes without children in its subtree, itself included
    * ``saved_tokens``: code points that one stored copy of each node saves over
      a copy per conversation, in its subtree
    * ``ends_sha256``: SHA-256 of the ids of conversations that end there,
      ascending and joined by commas

    The root has no turns and no parent, and every conversation starts with it.
    Turns are ordered as in ``number_turns``, which also says what nulls and
    repeated rows mean. Other columns are not read. An empty table has no nodes.
    """
    rows = openings(conversations, conversations if ids is None else ids).checkpoint()
    nodes = rows.groupBy("high", "low").agg(F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_high", "parent_low", "chars"))).checkpoint()
    size = nodes.agg(F.count("*").alias("nodes"), F.max("n_convs").alias("convs"), F.max("depth").alias("depth")).first()
    most = math.isqrt(size["convs"] or 0) + 1

    # The subtree of a node is named for its smallest conversation's first opening that is not busy.
    # Each busy node stands for over sqrt(C) rows, so there are at most rows / sqrt(C) of them.
    busy = F.broadcast(nodes.where(F.col("n_convs") > most).select("high", "low"))
    tops = rows.join(busy, ["high", "low"], "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", "high")).alias("top"))
    shards = F.lit(max(1, size["nodes"] // SHARD_NODES))
    shard = F.when(F.col("n_convs") > most, -1).otherwise(F.pmod("top.high", shards))
    nodes = nodes.join(tops, "conv_id", "left").withColumn("shard", shard).drop("top").checkpoint()

    schema = ", ".join(f"{name} long" for name in [*_NODE, *_TOTALS, "parent_conv_id"])
    done, passed = [], None
    for band in range((size["depth"] or 0) // BAND, -1, -1):
        for top in (False, True):
            here = nodes.where((F.floor(F.col("depth") / BAND) == band) & ((F.col("shard") < 0) == top))
            if passed is None:
                here = here.withColumns({name: F.lit(0).cast("long") for name in _TOTALS})
            else:
                here = here.join(passed, ["high", "low"], "left").fillna(0, _TOTALS)
            here = here.groupBy("shard").applyInArrow(_add_up, schema).checkpoint()
            up = here.where("parent_conv_id is null and depth > 0").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
            up = up.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
            passed = up if passed is None else passed.unionByName(up).groupBy("high", "low").agg(*(F.sum(c).alias(c) for c in _TOTALS))
            done.append(here)
    tree = done[0]
    for part in done[1:]:
        tree = tree.unionByName(part)

    # Parents in another shard are busy nodes or end a band. They may have very many children but
    # are fewer than rows / sqrt(C) + rows / BAND, so they are broadcast.
    apart = tree.where("parent_conv_id is null and depth > 0").select(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).distinct()
    parents = nodes.join(apart, ["high", "low"]).select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("other_parent"))
    tree = tree.join(F.broadcast(parents), ["parent_high", "parent_low"], "left").join(_end_digests(rows), ["high", "low"], "left")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return tree.select("conv_id", "depth", F.coalesce("parent_conv_id", "other_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))

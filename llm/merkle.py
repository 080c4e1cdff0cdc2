"""A Merkle manifest of a table, to prove and check single rows.

Every row is a leaf, every group of rows has a tree over its leaves in id order,
and a last tree joins the groups. A leaf's place comes from bitmaps of the ids
(``llm.bitmap_rank``). Places key the arrays in which blocks of ``FAN ** LEVELS``
nodes are reduced, several levels at a time, so a table of 10**10 rows takes
three shuffles up and three down. No task holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators.ordering import with_row_position
from llm.bitmap_rank import with_places

FAN = 8
LEVELS = 4
BLOCK = FAN**LEVELS
_HEX = 64
_NODE = "tree long, slot long, nodes long, digest string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _runs(block: pa.Table) -> tuple[list[list[str]], str]:
    """A block's nodes joined run by run on each level, and its last digest."""
    slots = block.column("slot").to_numpy() % BLOCK
    digests = [""] * len(slots)
    for slot, digest in zip(slots.tolist(), block.column("digest").to_pylist(), strict=True):
        digests[slot] = digest
    left, levels = block.column("nodes")[0].as_py(), []
    while left > 1 and len(levels) < LEVELS:
        levels.append(["".join(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [_digest(run) for run in levels[-1]]
        left = -(-left // FAN)
    return levels, digests[0]


def _reduce(block: pa.Table) -> pa.Table:
    tree, slot, nodes = (block.column(c)[0].as_py() for c in ("tree", "slot", "nodes"))
    return pa.table({"tree": [tree], "slot": [slot // BLOCK], "nodes": [-(-nodes // BLOCK)], "digest": [_runs(block)[1]]})


def _descend(block: pa.Table, above: pa.Table) -> pa.Table:
    """Give each node of a block its siblings on every level up to the root."""
    levels, _ = _runs(block)
    siblings, places = [above.column("siblings")[0].as_py()], [above.column("places")[0].as_py()]
    for runs in reversed(levels):
        nodes = [(run, place, i) for i, run in enumerate(runs) for place in range(len(run) // _HEX)]
        siblings = [run[: place * _HEX] + run[(place + 1) * _HEX :] + siblings[i] for run, place, i in nodes]
        places = [f"{place}{len(run) // _HEX - 1}" + places[i] for run, place, i in nodes]
    own = (block.column("slot").to_numpy() % BLOCK).tolist()
    for name, values in (("siblings", siblings), ("places", places)):
        block = block.append_column(name, pa.array([values[i] for i in own], pa.string()))
    subroot = above.column("subroot")[0].as_py()
    return block.append_column("subroot", pa.array([subroot] * len(own), pa.string()))


def _down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    schema = T.StructType([*nodes.schema.fields, *(T.StructField(c, T.StringType()) for c in ("siblings", "places", "subroot"))])
    block = F.floor(F.col("slot") / BLOCK).alias("block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", F.col("slot").alias("block"))).applyInArrow(_descend, schema)


def _up(layers: list[DataFrame], nodes: int) -> None:
    """Reduce the last layer, block by block, until every tree has one node."""
    while nodes > 1:
        last = layers[-1].select("tree", "slot", "nodes", "digest")
        layers.append(last.groupBy("tree", F.floor(F.col("slot") / BLOCK)).applyInArrow(_reduce, _NODE).checkpoint())
        nodes = -(-nodes // BLOCK)


def merkle_manifest(leaves: DataFrame, group: str = "lang", id_column: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Roots and proof of every leaf.

    ``leaves`` has one row per leaf with its ``digest`` (``row_digest``), a long
    id and a group. Leaves ascend by id within their group. In every tree, 8
    nodes in a row become one, the hash of their digests joined as text, until
    one is left. The groups' roots, null first and then by name, form the last tree.

    Returns the columns of ``leaves`` and ``subroot`` (the group's root), ``root``,
    ``siblings`` (the digests that a proof needs, level by level from the leaf up)
    and ``places`` (for each level the node's place among its siblings and their
    number, a digit each). Repeated and missing ids come last in their group, by
    id and digest. An empty table has an empty manifest. ``leaves`` can't have
    columns of these names, or ``tree``, ``slot`` and ``nodes``.
    """
    groups = with_row_position(leaves.groupBy(group).agg(F.count("*").alias("nodes")), [F.col(group).asc_nulls_first()], "tree").checkpoint()
    trees, largest = groups.agg(F.count("*"), F.max("nodes")).first()
    numbered = leaves.join(groups.withColumnRenamed(group, "_tree_of"), F.col(group).eqNullSafe(F.col("_tree_of"))).drop("_tree_of")
    placed = with_places(numbered, "tree", id_column, digest).checkpoint()
    layers = [placed.withColumn("digest", F.col(digest)) if digest != "digest" else placed]
    _up(layers, largest or 0)
    groups_at = len(layers)
    layers.append(layers[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("slot"), F.lit(trees).cast("long").alias("nodes"), "digest").checkpoint())
    _up(layers, trees)

    top = layers[-1].first()
    above = layers[-1].select("tree", "slot", "digest", *(F.lit("").alias(c) for c in ("siblings", "places", "subroot")))
    for at in range(len(layers) - 2, -1, -1):
        if at == groups_at - 1:
            above = above.select((F.col("slot") + 1).alias("tree"), F.lit(0).cast("long").alias("slot"), "siblings", "places", F.col("digest").alias("subroot"))
            if at > 0:
                above = layers[at].select("tree", "slot", "digest").join(above, ["tree", "slot"])
                continue
        above = _down(layers[at], above)
    return above.withColumn("root", F.lit(top["digest"] if top else None)).select(*leaves.columns, "subroot", "root", "siblings", "places")


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for digest, siblings, places in zip(*(batch.column(c).to_pylist() for c in ("claimed", "siblings", "places")), strict=True):
            for place, others in zip(places[::2], places[1::2], strict=True) if digest is not None else ():
                run, siblings = siblings[: int(others) * _HEX], siblings[int(others) * _HEX :]
                cut = int(place) * _HEX
                digest = _digest(run[:cut] + digest + run[cut:])
            found.append(digest)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "folded_root"])


def fold_proofs(claims: DataFrame) -> DataFrame:
    """Add ``folded_root``, the root that ``claimed``, ``siblings`` and ``places`` give.

    It is the manifest's root exactly when the claimed leaf is the one in the
    manifest. A null claim has a null root.
    """
    return claims.mapInArrow(_folded, T.StructType([*claims.schema.fields, T.StructField("folded_root", T.StringType())]))


def check_copy(table: DataFrame, copy: DataFrame, fields: Sequence[str], group: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """Check each row of a copy against the manifest of the original table.

    Returns one row per row of ``table``: the id, ``leaf, subroot, root,
    proof_sha256`` (hash of the proof's digests joined as text), ``folded_root`` and
    ``verified``. A row that the copy lacks, or that has no id, is not verified.
    Of rows with one id, the copy's smallest digest counts. Columns other
    than the id, ``group`` and ``fields`` are not read.
    """
    leaves = table.select(id_column, F.col(group).alias("_group"), row_digest(*fields).alias("leaf"))
    claims = copy.select(id_column, row_digest(*fields).alias("claimed")).groupBy(id_column).agg(F.min("claimed").alias("claimed"))
    manifest = merkle_manifest(leaves.join(claims, id_column, "left").checkpoint(), "_group", id_column)
    proof = F.sha2(F.col("siblings").cast("binary"), 256).alias("proof_sha256")
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return fold_proofs(manifest).select(id_column, "leaf", "subroot", "root", proof, "folded_root", verified)

"""Nearest vectors by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample, and every row is filed under a leaf.
A query walks the tree best branch first, through a priority queue, and
visits a number of leaves. That number grows until the recall measured
against exact answers, for a sample of queries, reaches its target.

Rows and queries of a leaf are dealt into cells of bounded size, so a leaf
that holds a third of all rows is shared among many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.sources.paths import new_job_folder

# Bounds of the sample that the tree is fitted on and of the queries that recall is measured on.
FIT_ROWS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 100
CELL_ROWS = 4096


@dataclass
class Node:
    center: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


@dataclass
class Tree:
    root: Node
    leaves: int

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: the nearest centre at each level."""
        leaf = np.zeros(len(vectors), dtype=np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not node.children:
                leaf[rows] = node.leaf
                continue
            centers = np.stack([c.center for c in node.children])
            near = np.argmin((centers**2).sum(1) - 2 * vectors[rows] @ centers.T, axis=1)
            todo += [(child, rows[near == k]) for k, child in enumerate(node.children) if (near == k).any()]
        return leaf

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first leaves of a walk that always takes the most promising branch."""
        queue, tie, found = [(0.0, 0, self.root)], 0, []
        while queue and len(found) < leaves:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                found.append(node.leaf)
                continue
            for child, score in zip(node.children, np.stack([c.center for c in node.children]) @ query, strict=True):
                tie += 1
                heapq.heappush(queue, (-float(score), tie, child))
        return found


def fit_tree(sample: np.ndarray, seed: int = 0) -> Tree:
    random, count = np.random.default_rng(seed), 0

    def grow(rows: np.ndarray) -> Node:
        nonlocal count
        node = Node(rows.mean(axis=0) if len(rows) else np.zeros(sample.shape[1] if sample.ndim == 2 else 0))
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF_SAMPLE else rows
        if len(distinct) > max(BRANCHES, LEAF_SAMPLE // 4) and len(rows) > LEAF_SAMPLE:
            centers = distinct[random.choice(len(distinct), BRANCHES, replace=False)]
            for _ in range(12):
                near = np.argmin((centers**2).sum(1) - 2 * rows @ centers.T, axis=1)
                centers = np.stack([rows[near == k].mean(axis=0) if (near == k).any() else centers[k] for k in range(BRANCHES)])
            near = np.argmin((centers**2).sum(1) - 2 * rows @ centers.T, axis=1)
            groups = [rows[near == k] for k in range(BRANCHES) if (near == k).any()]
            if len(groups) > 1:
                node.children = [grow(g) for g in groups]
                return node
        node.leaf, count = count, count + 1
        return node

    return Tree(grow(sample), count)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows by exact inner product, its own id left out.

    Scores are summed row by row in one order, so equal vectors score equally
    and the smaller id wins.
    """
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for begin in range(0, len(queries), 512):
        block, ids = queries[begin : begin + 512], query_ids[begin : begin + 512]
        rough = block @ rows.T
        rough[ids[:, None] == row_ids[None, :]] = -np.inf
        keep = min(k, rough.shape[1])
        least = -np.partition(-rough, keep - 1, axis=1)[:, keep - 1]
        for i, floor in enumerate(least):
            some = np.flatnonzero((rough[i] >= floor - 1e-9 * (1 + abs(floor) if np.isfinite(floor) else 0)) & (rough[i] > -np.inf))
            score = (rows[some] * block[i]).sum(axis=1)
            best = some[order := np.lexsort((row_ids[some], -score))[:k]]
            out.append((np.full(len(best), ids[i]), row_ids[best], score[order]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", target_recall: float = TARGET_RECALL, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Find the ``k`` rows with the largest inner product for every query row.

    ``is_query`` is a condition on ``vectors``. Returns ``(query_id, rank,
    vec_id, score)``, ranks from 1, ties to the smaller id. All rows but the
    query's own are candidates; a query with fewer than ``k`` gets them all.

    Vectors that are null, empty, all zero, or hold a null or non-finite
    component take no part, and neither do null ids or vectors whose length
    differs from the most frequent one. Ids should be unique. The tree is fitted on at most
    ``fit_rows`` rows, chosen by a hash of the id; every row is indexed.
    """
    spark = vectors.sparkSession
    raw = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), raw.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == length["n"])

    by_hash = F.xxhash64("id")
    tree = fit_tree(_matrix(rows.orderBy(by_hash, "id").limit(fit_rows).select("v").toArrow()["v"]))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(_matrix(batch.column("v"))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    path = f"{new_job_folder(spark, 'vector-index')}/rows"
    rows.mapInArrow(filed, "id long, v array<double>, asks boolean, leaf long").write.parquet(path)
    index = spark.read.parquet(path)

    # Exact answers for a sample of queries tell how many leaves to visit.
    asked = index.where("asks").orderBy(by_hash, "id").limit(CALIBRATION_QUERIES).select("id", "v").toArrow()
    if not len(asked):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries, query_ids = _matrix(asked["v"]), asked["id"].to_numpy()

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                query, found, score = nearest_in(queries, query_ids, _matrix(batch.column("v")), batch.column("id").to_numpy(), k)
                leaf = pd.Series(batch.column("leaf").to_numpy(), index=batch.column("id").to_numpy())
                leaf = leaf[~leaf.index.duplicated()].loc[found].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(score), pa.array(leaf)], names=["query_id", "vec_id", "score", "leaf"])

    truth = _best(index.select("id", "v", "leaf").mapInArrow(exact, "query_id long, vec_id long, score double, leaf long"), k).select("query_id", "leaf").toPandas()
    walks = {int(q): {leaf: place for place, leaf in enumerate(tree.visit(v, tree.leaves))} for q, v in zip(query_ids, queries, strict=True)}
    needed = np.array([walks[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"], strict=True)])
    visits = 1
    while len(needed) and (needed <= visits).mean() < target_recall:
        visits += 1

    leaves = index.groupBy("leaf").agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("asks")).collect()
    held_in = {r["leaf"]: r["n"] for r in leaves}
    cells = {r["leaf"]: (-(-r["n"] // CELL_ROWS), -(-r["asks"] * visits // CELL_ROWS) or 1) for r in leaves}
    cells = spark.createDataFrame([(int(leaf), int(a), int(b)) for leaf, (a, b) in cells.items()], "leaf long, row_cells long, query_cells long")

    def near_leaves(vector: list[float]) -> list[int]:
        """The leaves to visit, and more of them while they hold fewer than ``k`` other rows."""
        count = visits
        while True:
            near = tree.visit(np.array(vector), count)
            if count >= tree.leaves or sum(held_in.get(leaf, 0) for leaf in near) > k:
                return near
            count *= 2

    probes = F.udf(near_leaves, "array<long>")
    numbers = lambda column: F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))
    asking = index.where("asks").select("id", "v", F.explode(probes("v")).alias("leaf")).join(F.broadcast(cells), "leaf")
    asking = asking.withColumn("query_cell", F.pmod(by_hash, "query_cells")).withColumn("row_cell", numbers("row_cells")).select("leaf", "row_cell", "query_cell", "id", "v")
    held = spark.read.parquet(path).join(F.broadcast(cells), "leaf").withColumn("row_cell", F.pmod(by_hash, "row_cells")).withColumn("query_cell", numbers("query_cells")).select("leaf", "row_cell", "query_cell", "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = nearest_in(_matrix(left["v"]), left["id"].to_numpy(), _matrix(right["v"]), right["id"].to_numpy(), k) if len(left) and len(right) else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("leaf", "row_cell", "query_cell")
    found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")

"""Toxicity scores from the nearest labelled examples.

A text's terms are its words and their first four and six bytes. All terms of
the examples form the vocabulary; their TF-IDF weights use document counts of
the whole corpus. A text's score comes from votes of its
nearest examples by cosine, weighted by closeness and calibrated on the
examples themselves, each one left out of its own vote.

The index is inverted: each term lists its examples in blocks with the
block's largest weight. The sum of these bounds tells which blocks can hold
a nearer example, and the others are skipped, so the search is exact. The most
frequent terms occur in nearly every block; their weights form a matrix, and
many texts are multiplied with it at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.names import free_name
from llm.words import ASCII_GAPS, lower_table, piece_hashes, spread, text_chunks, word_bounds

# Bound of what is learnt from labelled rows: examples per class.
EXAMPLES_PER_CLASS = 1000
NEAREST = 40
BLOCK_EXAMPLES = 64
# So many of the most frequent terms are kept as a matrix, and so many texts are multiplied with it at a time.
MATRIX_TERMS = 2048
MATRIX_TEXTS = 256
# Texts are split into terms in runs of about so many bytes.
RUN_BYTES = 400_000

_LETTERS = lower_table(ASCII_GAPS)


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Terms of many texts: the first row of a run, each term's row, and the terms."""
    for row, data, starts in text_chunks(column, RUN_BYTES):
        letters = _LETTERS[data]
        first, last = word_bounds(letters, starts)
        owner = np.searchsorted(starts, first, side="right") - 1
        hashes, owners = [], []
        for length in (4, 6, None):
            long = slice(None) if length is None else last - first >= length
            end = last[long] if length is None else first[long] + length - 1
            hashes.append(piece_hashes(letters, first[long], end) ^ np.uint64(length or 0))
            owners.append(owner[long])
        yield row, np.concatenate(owners), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Everything that scoring needs; its size grows with the examples, not with the corpus."""

    terms: np.ndarray  # sorted term hashes
    idf: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # what each example stands for in the labelled rows
    ids: list
    matrix: np.ndarray | None = None  # [frequent term, example]
    matrix_row: np.ndarray | None = None  # by term: its row in the matrix, or -1
    postings: np.ndarray | None = None  # examples, by term
    values: np.ndarray | None = None
    cells: np.ndarray | None = None  # by term: where its blocks begin
    blocks: np.ndarray | None = None  # the block of each cell
    places: np.ndarray | None = None  # where each cell's postings begin
    bounds: np.ndarray | None = None  # each cell's largest weight
    slope: float = 1.0
    shift: float = 0.0
    empty: float = 0.0

    def vectors(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Row, term numbers and unit-length weights of every text that has terms."""
        for row, owner, hashes in _terms(column):
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1) if len(self.terms) else np.zeros(0, int)
            known = self.terms[at] == hashes if len(self.terms) else np.zeros(0, bool)
            keys, counts = np.unique(owner[known].astype(np.int64) * len(self.terms) + at[known] if len(self.terms) else at, return_counts=True)
            if not len(keys):
                continue
            owners, terms = np.divmod(keys, len(self.terms))
            cuts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield row + int(owners[a]), terms[a:b], self.weigh(terms[a:b], counts[a:b])

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of a text's terms, scaled to unit length."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.linalg.norm(weights)

    def neighbours(self, column: pa.Array, own: list[int] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Row, nearest examples and their cosines of every text that has terms.

        ``own`` gives for each text the example that it is itself, to leave out.
        """
        vectors = self.vectors(column)
        while some := list(islice(vectors, MATRIX_TEXTS)):
            frequent = np.zeros((len(some), len(self.matrix)), dtype=np.float32)
            for k, (_, terms, weights) in enumerate(some):
                at = self.matrix_row[terms]
                frequent[k, at[at >= 0]] = weights[at >= 0]
            for (row, terms, weights), part in zip(some, frequent @ self.matrix, strict=True):
                rare = self.matrix_row[terms] < 0
                yield row, *self.nearest(part, terms[rare], weights[rare], -1 if own is None else own[row])

    def nearest(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first, ties to the earlier example.

        ``scores`` is the frequent terms' part of every example's cosine.
        """
        lengths = self.cells[terms + 1] - self.cells[terms]
        cells, term = spread(self.cells[terms], lengths), np.repeat(np.arange(len(terms)), lengths)
        by_block = scores.reshape(-1, BLOCK_EXAMPLES)
        blocks = self.blocks[cells]
        bound = by_block.max(axis=1) + np.bincount(blocks, weights[term] * self.bounds[cells], len(by_block))
        # Other terms only add to the scores, so the last of the nearest examples is at least as near as this; one more for the one left out.
        least = np.partition(scores, -NEAREST - 1)[-NEAREST - 1] if len(scores) > NEAREST else 0
        wanted = bound >= least - 1e-5

        # The wanted cells of a term are read in runs of neighbours.
        cells, term = cells[wanted[blocks]], term[wanted[blocks]]
        breaks = np.flatnonzero((cells[1:] != cells[:-1] + 1) | (term[1:] != term[:-1])) + 1
        first, last = np.append(0, breaks)[: len(cells)], np.append(breaks, len(cells))[: len(cells)] - 1
        begin = self.places[cells[first]]
        size = self.places[cells[last] + 1] - begin
        part = spread(begin, size)
        total = scores + np.bincount(self.postings[part], np.repeat(weights[term[first]], size) * self.values[part], len(scores))
        found = np.flatnonzero((total > 0) & np.repeat(wanted, BLOCK_EXAMPLES))
        found = found[found != leave_out]
        cosines, near = total[found], total[found].round(6)
        if len(found) > NEAREST:
            some = near >= np.partition(near, -NEAREST)[-NEAREST]
            found, cosines, near = found[some], cosines[some], near[some]
        best = np.lexsort((found, -near))[:NEAREST]
        return found[best], cosines[best]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        votes = cosines**2 * self.weights[found]
        return float((votes * self.labels[found]).sum() / votes.sum()) if len(found) and votes.sum() > 0 else np.nan

    def calibrated(self, vote: float) -> float:
        return self.empty if np.isnan(vote) else float(1 / (1 + np.exp(-(self.slope * vote + self.shift))))


def _sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, chosen by a hash of the id."""
    order = F.xxhash64("id"), F.col("id")
    return labelled.where("label = 1").orderBy(*order).limit(per_class).unionByName(labelled.where("label = 0").orderBy(*order).limit(per_class))


def fit_toxicity(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Learn from labelled texts.

    ``labels`` holds ids and 0 or 1; rows with another or no label are
    ignored, and so are labels without a text. At most ``per_class`` rows of
    each class are learnt from, with all their terms. Term counts cover all texts. Without any
    label every score is 0; with one class only, that class's share.
    """
    spark = texts.sparkSession
    labelled = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    shares = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = _sample(labelled, per_class)
    source = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = source.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).checkpoint()
    sizes = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        z = np.zeros(0)
        return ToxicityModel(z.astype(np.uint64), z, z, z, [], empty=float(next(iter(sizes), 0)))

    counted = T.StructType([examples.schema["id"], *T.StructType.fromDDL("label int, terms array<long>, counts array<long>").fields])
    rows = examples.select("id", "label", "text").mapInArrow(_counted_terms, counted).orderBy("label", "id").toArrow().combine_chunks()
    hashes = rows["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
    known = np.unique(hashes)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for _, owner, hashes in _terms(batch.column("text")):
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                hit = known[at] == hashes if len(known) else np.zeros(0, bool)
                counts += np.bincount(np.unique(owner[hit].astype(np.int64) * len(known) + at[hit]) % len(known), minlength=len(counts)) if hit.any() else 0
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["term", "n"])

    frequency = np.zeros(len(known) + 1)
    counted = source.select("text").mapInArrow(count_documents, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    model = _indexed(known, idf, rows, shares)
    votes = np.full(len(model.labels), np.nan)
    for example, vote in examples.select("id", "text").mapInArrow(_own_votes(spark.sparkContext.broadcast(model)), "example long, vote double").collect():
        votes[example] = vote
    _calibrate(model, votes)
    return model


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its terms and how often it has them."""
    for batch in batches:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * len(batch)
        for row, owner, hashes in _terms(batch.column("text")):
            order = np.argsort(owner, kind="stable")
            texts, starts = np.unique(owner[order], return_index=True)
            for text, part in zip(texts, np.split(hashes[order], starts[1:]), strict=True):
                found[row + text] = np.unique(part, return_counts=True)
        lists = [pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in range(2)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], names=["id", "label", "terms", "counts"])


def _own_votes(shared: Broadcast) -> Callable:
    """The vote on every example by the others."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        number = {example: k for k, example in enumerate(model.ids)}
        for batch in batches:
            own = [number[example] for example in batch.column("id").to_pylist()]
            votes = [(own[row], model.vote(found, cosines)) for row, found, cosines in model.neighbours(batch.column("text"), own)]
            yield pa.RecordBatch.from_arrays([pa.array([v[0] for v in votes], pa.int64()), pa.array([v[1] for v in votes], pa.float64())], names=["example", "vote"])

    return vote


def _indexed(known: np.ndarray, idf: np.ndarray, rows: pa.Table, shares: dict) -> ToxicityModel:
    """Index the examples' terms in blocks; ``rows`` holds ``id, label, terms, counts``."""
    labels = rows["label"].to_numpy().astype(float)
    weights = np.where(labels == 1, shares[1] / (labels == 1).sum(), shares[0] / (labels == 0).sum())
    model = ToxicityModel(known, idf, labels, weights, rows["id"].to_pylist())
    terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
    ends = terms.offsets.to_numpy()
    example = np.repeat(np.arange(len(labels)), np.diff(ends))
    term = np.searchsorted(known, terms.flatten().to_numpy().view(np.uint64))
    value = (1 + np.log(counts.flatten().to_numpy())) * idf[term]
    value /= np.sqrt(np.bincount(example, value**2, len(labels)))[example]
    blocks = -(-len(labels) // BLOCK_EXAMPLES)
    held = np.bincount(term, minlength=len(known))
    frequent = np.sort(np.argsort(-held, kind="stable")[:MATRIX_TERMS])
    model.matrix_row = np.full(len(known), -1, dtype=np.int32)
    model.matrix_row[frequent] = np.arange(len(frequent))
    at = model.matrix_row[term]
    model.matrix = np.zeros((len(frequent), blocks * BLOCK_EXAMPLES), dtype=np.float32)
    model.matrix[at[at >= 0], example[at >= 0]] = value[at >= 0]

    example, term, value = example[at < 0], term[at < 0], value[at < 0]
    order = np.lexsort((example, term))
    model.postings, model.values = example[order].astype(np.int32), value[order].astype(np.float32)
    cell, begin = np.unique(term[order] * blocks + model.postings // BLOCK_EXAMPLES, return_index=True)
    model.places = np.r_[begin, len(order)].astype(np.int32)
    model.blocks = (cell % blocks).astype(np.int32)
    model.cells = np.searchsorted(cell, np.arange(len(known) + 1) * blocks).astype(np.int32)
    model.bounds = np.maximum.reduceat(model.values, begin) if len(begin) else model.values

    return model


def _calibrate(model: ToxicityModel, votes: np.ndarray) -> None:
    """Fit how likely a label of 1 is, given the vote; examples without a vote have none of the terms."""
    labels, weights = model.labels, model.weights
    none = np.isnan(votes)
    model.empty = float((weights * labels)[none].sum() / weights[none].sum()) if none.any() else float((weights * labels).sum() / weights.sum())
    x, y, w = votes[~none], labels[~none], weights[~none]
    slope, shift = 4.0, -2.0
    for _ in range(50):  # Newton steps of a logistic fit, kept finite by a weak prior
        p = 1 / (1 + np.exp(-(slope * x + shift)))
        gradient = np.array([(w * (y - p) * x).sum() - 0.1 * slope, (w * (y - p)).sum() - 0.1 * shift])
        curve = w * p * (1 - p)
        hessian = np.array([[(curve * x * x).sum() + 0.1, (curve * x).sum()], [(curve * x).sum(), curve.sum() + 0.1]])
        move = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        slope, shift = slope + move[0], shift + move[1]
    model.slope, model.shift = float(slope), float(shift)


def score_toxicity(texts: DataFrame, model: ToxicityModel, text_column: str = "text", score: str = "toxicity", evidence: str = "nearest_examples") -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples as text, nearest first).

    All columns are kept, and the new ones must have other names. A text without any term of the vocabulary, also a
    null or empty one, gets the toxic share of examples without terms.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in batches:
            scores, near = np.full(len(column), model.empty), [[] for _ in range(len(column))]
            if len(model.terms):
                for row, found, cosines in model.neighbours(column):
                    scores[row] = model.calibrated(model.vote(found, cosines))
                    near[row] = [str(model.ids[i]) for i in found[:3]]
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(near, pa.list_(pa.string()))], names=["score", "examples"])

    for name in (score, evidence):
        if free_name(texts, name) != name:
            raise ValueError(f"the table already has a column {name}")
    result, both = F.arrow_udf(scored, "score double, examples array<string>"), free_name(texts, "scored")
    added = texts.withColumn(both, result(F.col(text_column)))
    return added.select(*(F.col(f"`{c}`") for c in texts.columns), F.col(f"{both}.score").alias(score), F.col(f"{both}.examples").alias(evidence))


def held_out(id_column: Column) -> Column:
    """One in five ids, by CRC-32 of the id as text."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0

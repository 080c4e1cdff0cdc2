"""Text quality by co-training two views of a document.

One classifier sees only the text, the other only the metadata. In each of
several rounds both score all unlabelled rows, and the rows that one is surest
of join the other's training set. Both are then calibrated on labelled rows
that neither was trained on, and their log odds are averaged into one score.

The scores of a round are computed where the rows are. Only a sample of the
surest rows, of bounded size, goes to the classifiers' training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.words import ASCII_GAPS, lower_table, piece_hashes, text_chunks, word_bounds

# Bounds of what is learnt from: labelled rows, and about so many rows a round that one classifier labels for the other.
LABELLED_ROWS = 8000
GUESSED_ROWS = 500
ROUNDS = 4
# The part of the unlabelled rows that a classifier is surest of, in each round.
SUREST_PART = 1 / 16
WORD_BINS = 512
META_BINS = 64

_LETTERS = lower_table(ASCII_GAPS)
# Shares of a text's bytes: lines, blanks, digits, capitals, letters, sentence marks, other marks, non-ASCII.
_KINDS = np.full(256, 6, dtype=np.uint8)
for _kind, _bytes in enumerate([[10], [9, 13, 32], range(48, 58), range(65, 91), range(97, 123), b".,;:!?'\"-()"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 7


def text_features(column: pa.Array) -> np.ndarray:
    """Byte shares, word lengths and hashed words of every text, whole texts only."""
    out = []
    for _, data, starts in text_chunks(column):
        size = np.maximum(1, np.diff(starts))[:, None]
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        kinds = np.bincount(text * 8 + _KINDS[data], minlength=8 * len(size)).reshape(-1, 8) / size
        letters = _LETTERS[data]
        first, last = word_bounds(letters, starts)
        owner = np.searchsorted(starts, first, side="right") - 1
        bins = (piece_hashes(letters, first, last) % np.uint64(WORD_BINS)).astype(np.int64)
        words = np.bincount(owner * WORD_BINS + bins, minlength=WORD_BINS * len(size)).reshape(-1, WORD_BINS)
        count = np.maximum(1, words.sum(axis=1))[:, None]
        length = np.bincount(owner, weights=last - first + 1, minlength=len(size))[:, None] / count
        out.append(np.hstack([np.sqrt(kinds) * 3, length / 5, np.log1p(size) / 5, words / count * 10]))
    return np.vstack(out) if out else np.zeros((0, 10 + WORD_BINS))


def metadata_features(columns: pd.DataFrame) -> np.ndarray:
    """Numbers as logarithms, everything else hashed; nulls have a value of their own."""
    out = []
    for name in columns:
        values = columns[name]
        if pd.api.types.is_numeric_dtype(values):
            x = np.log1p(values.abs().fillna(0).to_numpy(dtype=float))
            out += [np.stack([x / 5, (x / 5) ** 2, values.isna().to_numpy(dtype=float)], axis=1)]
        else:
            hashed = pd.util.hash_array(values.astype("string").fillna("\0").to_numpy(dtype=object)) % np.uint64(META_BINS)
            out += [np.eye(META_BINS)[hashed.astype(int)]]
    return np.hstack(out) if out else np.zeros((len(columns), 0))


class LinearView:
    """Logistic regression by accelerated gradient steps, with a calibrated output."""

    def __init__(self, width: int):
        self.weights, self.slope, self.shift = np.zeros(width + 1), 1.0, 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[:-1] + self.weights[-1]

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> None:
        x = np.hstack([x, np.ones((len(x), 1))])
        balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
        rate, ahead, before = 4 / max(1e-9, float((balance[:, None] * x * x).sum())), self.weights.copy(), self.weights
        for k in range(steps):
            gradient = x.T @ (balance * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)) + ridge * ahead
            now = ahead - rate * gradient
            ahead, before = now + k / (k + 3) * (now - before), now
        self.weights = before

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        inner = LinearView(1)
        score = self.raw(x)
        spread = max(1e-9, float(np.std(score)))
        inner.fit((score / spread)[:, None], y, steps=500)
        self.slope, self.shift = inner.weights[0] / spread, inner.weights[1]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * self.raw(x) + self.shift, -8, 8)


# For each view the keys, features and labels of rows.
Guesses = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def co_train(views: Sequence[np.ndarray], labels: np.ndarray, surest: Callable[[list[LinearView], float], Guesses], rounds: int = ROUNDS) -> list[LinearView]:
    """Train one classifier per view on rows labelled 0 or 1.

    ``surest(models, share)`` gives for each view unlabelled rows that the
    other view's classifier is surest of, ``share`` of them good. A row that
    is given again takes its new label.
    """
    held = np.arange(len(labels)) % 5 == 0
    models = [LinearView(x.shape[1]) for x in views]
    share = float(labels[~held].mean())
    guesses: Guesses = [(labels[:0], x[:0], labels[:0]) for x in views]
    for turn in range(rounds + 1):
        for model, x, (_, more, guessed) in zip(models, views, guesses, strict=True):
            model.fit(np.vstack([x[~held], more]), np.r_[labels[~held], guessed])
        if turn < rounds:
            for k, newer in enumerate(surest(models, share)):
                both = [np.concatenate(pair) for pair in zip(newer, guesses[k], strict=True)]
                once = np.unique(both[0], return_index=True)[1]
                guesses[k] = both[0][once], both[1][once], both[2][once]
    for model, x in zip(models, views, strict=True):
        if len(np.unique(labels[held])) == 2:
            model.calibrate(x[held], labels[held])
    return models


def _unpacked(column: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float16).reshape(len(column), -1).astype(np.float32)


def _surest_rows(pool: DataFrame, meta: Sequence[str], models: list[LinearView], share: float) -> Guesses:
    """Score all of ``pool`` and sample the rows that each classifier is surest of, for the other one."""

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = models[0].raw(_unpacked(batch.column("x").to_pylist())), models[1].raw(metadata_features(batch.select(meta).to_pandas()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(s, pa.float64()) for s in scores)], names=[*batch.schema.names, "raw0", "raw1"])

    scored = pool.mapInArrow(raw, T.StructType([*pool.schema.fields, *T.StructType.fromDDL("raw0 double, raw1 double").fields]))
    edges = scored.agg(*(F.percentile_approx(f"raw{k}", [SUREST_PART * (1 - share), 1 - SUREST_PART * share]) for k in (0, 1))).first()
    if edges[0] is None:
        return [(np.zeros(0, int), np.zeros((0, len(m.weights) - 1)), np.zeros(0, int)) for m in models]
    # Rows between the edges, and all rows if the scores are equal, have no label.
    for k, (low, high) in enumerate(edges):
        score = F.col(f"raw{k}")
        scored = scored.withColumn(f"label{k}", F.when((score <= low) & (score < high), 0).when((score >= high) & (score > low), 1))
    counts = scored.agg(F.count("label0"), F.count("label1")).first()
    chance = F.pmod("place", F.lit(1 << 20)) / (1 << 20)
    for k, n in enumerate(counts):
        scored = scored.withColumn(f"label{k}", F.when(chance < GUESSED_ROWS / max(1, n), F.col(f"label{k}")))
    rows = scored.where("label0 is not null or label1 is not null").drop("raw0", "raw1").toPandas().sort_values("place", kind="stable")
    first, second = (rows[rows[f"label{k}"].notna()] for k in (0, 1))
    text = _unpacked(second["x"].tolist()) if len(second) else np.zeros((0, len(models[0].weights) - 1))
    metadata = metadata_features(first[list(meta)]) if len(first) else np.zeros((0, len(models[1].weights) - 1))
    return [(second["place"].to_numpy(), text, second["label1"].to_numpy(dtype=int)), (first["place"].to_numpy(), metadata, first["label0"].to_numpy(dtype=int))]


def score_quality(texts: DataFrame, labels: DataFrame, metadata: Sequence[str], id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", learn_from: Column | None = None) -> DataFrame:
    """Add ``quality_score`` (0 to 1), ``text_score`` and ``metadata_score`` to every row.

    ``labels`` holds ids and 0 or 1; other values are ignored. At most
    ``LABELLED_ROWS`` labelled rows are learnt from, chosen by a hash of the
    id; ``learn_from`` may narrow them. In each round all rows without a label
    are scored, and about ``GUESSED_ROWS`` of the surest are learnt from,
    sampled by a hash. If
    every row has a label, the classifiers learn from labels only.
    All rows are scored, on whole texts. Null and empty texts have no words,
    and a null in ``metadata`` is a value of its own. With fewer than two
    classes among the labels every score is 0.5.
    """
    source = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *(F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)))
    meta = [f"m{i}" for i in range(len(metadata))]
    known = labels.withColumn("_learn", F.lit(True) if learn_from is None else learn_from).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"), "_learn").where("label in (0, 1) and id is not null")
    chosen = known.where("_learn").drop("_learn").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([row.tobytes() for row in text_features(batch.column("text")).astype(np.float16)], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if name == "text" else batch.column(name) for name in batch.schema.names], names=["x" if name == "text" else name for name in batch.schema.names])

    def featured(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(features, T.StructType([T.StructField("x", T.BinaryType()) if f.name == "text" else f for f in rows.schema]))

    rows = featured(source.join(F.broadcast(chosen), "id").orderBy("id")).toPandas()
    learnt = rows["label"].to_numpy()
    models = None
    if len(set(learnt)) == 2:
        pool = featured(source).join(known.select("id"), "id", "left_anti").select(F.xxhash64("id", "x").alias("place"), "x", *meta).checkpoint()
        models = co_train([_unpacked(rows["x"].tolist()), metadata_features(rows[meta])], learnt, lambda *state: _surest_rows(pool, meta, *state))

    def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, *columns in batches:
            a = b = np.zeros(len(text))
            if models:
                a = models[0].log_odds(text_features(pa.array(text, pa.string())))
                b = models[1].log_odds(metadata_features(pd.concat(columns, axis=1, keys=meta)))
            odds = {"quality_score": (a + b) / 2, "text_score": a, "metadata_score": b}
            yield pd.DataFrame({k: 1 / (1 + np.exp(-v)) for k, v in odds.items()})

    names = ["quality_score", "text_score", "metadata_score"]
    score = F.pandas_udf(scored, ", ".join(f"{n} double" for n in names))
    return texts.withColumn("_scores", score(F.col(text_column), *(F.col(c) for c in metadata))).withColumns({n: F.col(f"_scores.{n}") for n in names}).drop("_scores")

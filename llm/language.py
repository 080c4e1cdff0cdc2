"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to ``order`` bytes. A byte is
predicted from the longest context that has been seen; if the byte has not
been seen there, the model pays for an escape and goes on with the next shorter
one, down to all bytes being equally likely. The counts are fixed once they are
learned, so what a byte costs depends only on itself and the bytes before it. A text
belongs to the language that encodes it in the fewest bits.

All languages share one table per order, which holds for each string of a
context and a byte its cost in every language. Scoring a text takes one look-up
per byte for most bytes, however many languages there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.words import mix, text_chunks

UNKNOWN = "und"
# Texts per language to learn from, and bytes of each.
LEARNED_TEXTS = 2000
# Strings in the tree of one language; the rarest are left out.
TREE_STRINGS = 50_000
# A margin of so many bits makes one language twice as likely as another.
BITS_PER_DOUBT = 4.0

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


@dataclass
class Costs:
    """Costs in bits, for one length of string: a row for each string, a column for each language."""

    slots: np.ndarray
    keys: np.ndarray
    bits: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, bits: np.ndarray, escapes: np.ndarray) -> Costs:
        """Lay out rows so that a key is found where its hash points, or a few places on."""
        size = 1 << max(4, int(4 * len(keys)).bit_length())
        slots, left = np.full(size, len(keys), dtype=np.int32), np.arange(len(keys))
        places = _places(keys, size)
        while len(left):
            free = left[slots[places[left]] == len(keys)]
            slots[places[free]] = free
            left = left[slots[places[left]] != left]
            places[left] = (places[left] + 1) % size
        bits, escapes = (np.vstack([part, np.zeros_like(part[:1])]).astype(np.float32) for part in (bits, escapes))
        return cls(slots, np.append(keys, np.uint64(0)), bits, escapes)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or the last row, which costs nothing, for an unknown one."""
        none = len(self.keys) - 1
        rows, open_, places = np.full(len(keys), none), np.arange(len(keys)), _places(keys, len(self.slots))
        while len(open_):
            found = self.slots[places[open_]]
            hit = self.keys[found] == keys[open_]
            rows[open_[hit & (found != none)]] = found[hit & (found != none)]
            open_ = open_[~hit & (found != none)]
            places[open_] = (places[open_] + 1) % len(self.slots)
        return rows


def _places(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys) & np.uint64(size - 1)).astype(np.int64)


def _strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes up to each byte as a number, A-Z in lower case; before a text come zeros."""
    padded = np.concatenate([np.zeros(length - 1, np.uint64), _LOWER[data]])
    keys = np.zeros(len(data), dtype=np.uint64)
    for back in range(length):
        byte = padded[length - 1 - back : len(padded) - back].copy()
        for step in range(back):  # bytes that belong to the text before
            edge = starts[:-1][np.diff(starts) > step] + step
            byte[edge] = 0
        keys |= byte << np.uint64(8 * back)
    return keys


def _count(order: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("language").to_numpy(zero_copy_only=False)
            for row, data, starts in text_chunks(batch.column("text")):
                keys = _strings(data, starts, order + 1)
                texts = names[row : row + len(starts) - 1]
                of = np.repeat(texts, np.diff(starts))
                for name in np.unique(texts):
                    strings, n = np.unique(keys[of == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(strings), pa.string()), pa.array(strings.view(np.int64)), pa.array(n)], names=["language", "string", "n"])

    return count


@dataclass
class LanguageModel:
    """What every string of a context and a byte costs in each language."""

    languages: list[str]
    costs: list[Costs]
    new_byte: np.ndarray

    def bits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Length in bits of each text's code, one column for each language."""
        order = len(self.costs) - 1
        total = np.zeros((len(data), len(self.languages)), dtype=np.float32)
        strings = _strings(data, starts, order + 1)
        open_ = np.arange(len(data))
        for length in range(order + 1, 0, -1):
            costs = self.costs[length - 1]
            mask = np.uint64(2 ** (8 * length) - 1)
            rows = costs.rows(strings[open_] & mask)
            known = rows < len(costs.keys) - 1
            total[open_[known]] += costs.bits[rows[known]]
            open_ = open_[~known]
            if length > 1:  # escape from this context, if any language knows it
                shorter = self.costs[length - 2]
                total[open_] += shorter.escapes[shorter.rows((strings[open_] & mask) >> np.uint64(8))]
            else:
                total[open_] += self.new_byte
        filled = np.flatnonzero(np.diff(starts))
        sums = np.zeros((len(starts) - 1, len(self.languages)))
        if len(filled):
            sums[filled] = np.add.reduceat(total, starts[:-1][filled], axis=0, dtype=np.float64)
        return sums


def _model(counts: pd.DataFrame, order: int) -> LanguageModel:
    """Work out all costs, from the shortest contexts to the longest."""
    languages = sorted(counts["language"].unique())
    column = counts["language"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    found, shorter, contexts, escapes = [], None, None, None
    for length in range(1, order + 2):
        keys, row = np.unique(counts["string"].to_numpy().view(np.uint64) & np.uint64(2 ** (8 * length) - 1), return_inverse=True)
        n = np.zeros((len(keys), len(languages)))
        np.add.at(n, (row, column), counts["n"].to_numpy())
        # A context that was seen s times, with k kinds of bytes after it, escapes with the chance k / (s + k).
        contexts, context = np.unique(keys >> np.uint64(8), return_inverse=True)
        seen, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(seen, context, n)
        np.add.at(kinds, context, n > 0)
        whole = np.log2(np.maximum(seen + kinds, 1))
        escapes = np.where(seen > 0, whole - np.log2(np.maximum(kinds, 1)), 0.0)
        if shorter is None:
            new_byte, after_escape = escapes[0] + 8.0, 8.0
        else:
            after_escape = shorter[1][np.searchsorted(shorter[0], keys & np.uint64(2 ** (8 * length - 8) - 1))]
            of_context = np.zeros_like(shorter[1])
            at = np.minimum(np.searchsorted(contexts, shorter[0]), len(contexts) - 1)
            of_context[contexts[at] == shorter[0]] = escapes[at[contexts[at] == shorter[0]]]
            found.append(Costs.of(*shorter, of_context))
        shorter = keys, np.where(n > 0, whole[context] - np.log2(np.maximum(n, 1)), escapes[context] + after_escape)
    found.append(Costs.of(*shorter, np.zeros_like(shorter[1])))
    return LanguageModel(languages, found, new_byte.astype(np.float32))


def fit_languages(texts: DataFrame, order: int = 3, learned_texts: int = LEARNED_TEXTS, tree_strings: int = TREE_STRINGS) -> LanguageModel | None:
    """Learn the languages that ``texts(text, lang)`` are in.

    Rows without a text or language teach nothing. Up to ``learned_texts`` texts of each language
    are used, chosen by their hash and whole. Of each language, the
    ``tree_strings`` commonest strings of ``order`` bytes and the next one are
    kept, so the model's size does not grow with the texts. Returns None if
    there is nothing to learn from.
    """
    chosen = Window.partitionBy("language").orderBy("hash")
    known = texts.where("lang is not null and length(text) > 0").select(F.col("lang").alias("language"), "text", F.xxhash64("text").alias("hash"))
    first = known.select("language", "hash").distinct().withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= learned_texts).drop("n")
    known = known.join(F.broadcast(first), ["language", "hash"]).dropDuplicates(["language", "hash"]).select("language", "text")
    counts = known.mapInArrow(_count(order), "language string, string long, n long").groupBy("language", "string").agg(F.sum("n").alias("n"))
    common = Window.partitionBy("language").orderBy(F.desc("n"), "string")
    kept = counts.withColumn("at", F.row_number().over(common)).where(F.col("at") <= tree_strings).drop("at").toPandas()
    return _model(kept, order) if len(kept) else None


def _scored(model: LanguageModel, schema: T.StructType) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            best, margin = [], []
            for _, data, starts in text_chunks(batch.column("text")):
                bits = model.bits(data, starts)
                lead = (bits - bits.min(axis=1, keepdims=True)) / BITS_PER_DOUBT
                best.append(bits.argmin(axis=1))
                margin.append(1.0 / np.exp2(-np.minimum(lead, 1000)).sum(axis=1))
            rows = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            chosen = pa.array(names[np.concatenate(best)] if best else [], pa.string())
            yield pa.RecordBatch.from_arrays([*rows, chosen, pa.array(np.concatenate(margin) if margin else [], pa.float64())], names=schema.names)

    return score


def identify_language(texts: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: the id column, ``lang_pred`` and ``score``.

    ``score``, from 0 to 1, is the weight of the chosen language among all of
    them, by the lengths of their codes. A text that is null or has no letter
    gets ``und`` and the score 0, as do all texts without a model. Ties go to the
    first language by name. Other columns are not read.
    """
    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = texts.select(F.col(id_column), F.when(lettered, F.col(text_column)).alias("text"))
    unknown = F.lit(UNKNOWN)
    if model is None:
        return rows.select(id_column, unknown.alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([rows.schema[0], T.StructField("has_text", T.BooleanType()), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = rows.sparkSession.sparkContext.broadcast(model)
    scored = rows.select(id_column, F.col("text").isNotNull().alias("has_text"), "text").mapInArrow(lambda batches: _scored(shared.value, schema)(batches), schema)
    return scored.select(id_column, F.when(F.col("has_text"), F.col("lang_pred")).otherwise(unknown).alias("lang_pred"), F.when(F.col("has_text"), F.col("score")).otherwise(0.0).alias("score"))

"""Approximate summaries with bounded memory per task.

* Quantiles use Spark's ``percentile_approx`` (a mergeable
  Greenwald-Khanna summary); with accuracy ``A`` the rank error is at most
  ``1/A`` of the rows.
* Distinct counts use ``approx_count_distinct`` (HyperLogLog++), whose
  registers are merged map-side, so a hot group costs one sketch per task.
* Heavy targets use Misra-Gries summaries: every task keeps at most ``k``
  counters over its rows (decrementing all counters when a new key finds no
  free slot), and the per-task summaries are merged with the same rule.
  Each estimate is below the true count by at most ``E / (k + 1)``
  (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.paths import checkpoint_root

# The per-task functions below travel with the task, so executors need
# only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(
    df: DataFrame, column: str, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """One row per ``q``: ``q, value``, a value taken by some row."""
    summary = df.agg(
        F.percentile_approx(column, list(qs), accuracy).alias("values")
    )
    return summary.select(
        F.posexplode("values").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")


def approx_distinct_per_group(
    df: DataFrame, group: str, column: str, rsd: float = 0.01
) -> DataFrame:
    """``group, estimate`` of the number of distinct ``column`` values."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias("estimate"))


def _reduce_counters(keys: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from
    every counter and drop those that fall to zero."""
    if len(keys) <= k:
        return keys, counts
    cut = np.partition(counts, len(counts) - (k + 1))[len(counts) - (k + 1)]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def _summarize(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    keys = np.empty(0, dtype=np.int64)
    counts = np.empty(0, dtype=np.int64)
    seen = 0
    for batch in batches:
        values = batch[column].dropna().to_numpy(dtype=np.int64)
        if len(values) == 0:
            continue
        seen += len(values)
        bkeys, bcounts = np.unique(values, return_counts=True)
        merged = pd.Series(
            np.concatenate([counts, bcounts]), index=np.concatenate([keys, bkeys])
        ).groupby(level=0).sum()
        keys, counts = _reduce_counters(merged.index.to_numpy(), merged.to_numpy(), k)
    yield pd.DataFrame({"key": keys, "count": counts})
    yield pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [seen]})


def heavy_hitters(df: DataFrame, column: str, support: float, k: int) -> DataFrame:
    """Keys whose count may reach ``support * E`` with their estimates:
    ``key, count`` (estimates never above the truth, at most ``E/(k+1)``
    below it), from one pass with ``k`` counters per task. The summaries,
    which also count all rows under a null key, are checkpointed."""
    summaries = df.select(column).mapInPandas(
        lambda it: _summarize(it, column, k), "key long, count long"
    )
    checkpoint_root(df.sparkSession)
    summary = summaries.groupBy("key").agg(F.sum("count").alias("count")).checkpoint()
    merged = summary.where("key is not null")
    # The (k+1)-th largest merged counter is subtracted from all of them; a
    # take-ordered plan finds it with each task keeping only its best k+1.
    best = merged.orderBy(F.col("count").desc(), F.col("key")).limit(k + 1)
    cut = best.agg(
        F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).cast("bigint").alias("_cut")
    )
    total = summary.where("key is null").agg(F.sum("count").alias("_e"))
    return (
        merged.crossJoin(F.broadcast(cut))
        .crossJoin(F.broadcast(total))
        .select("key", (F.col("count") - F.col("_cut")).alias("count"), "_e")
        .where((F.col("count") > 0) & (F.col("count") >= F.lit(float(support)) * F.col("_e")))
        .select("key", "count")
    )

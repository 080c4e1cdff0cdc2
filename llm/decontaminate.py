"""Find and remove benchmark passages in training texts.

The benchmark's word windows form a hash set that is sent to every task.
Each text's words are scanned once: a word that is some window's key word
(its longest, which is rarely a common one) is a possible hit, and only there
is the whole window compared. Everything runs as Spark SQL functions.

The benchmark goes out in blocks of at most ``BLOCK_WINDOWS`` windows, so a
broadcast stays below about 100 MB however large the benchmark is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
BLOCK_WINDOWS = 200_000
# A text is contaminated when 1 in ``HIT_SHARE`` of its words is hit.
HIT_SHARE = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD_GAPS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def split_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, in their own case.

    The first and the last entry may be empty; no other can be.
    """
    return F.split(F.coalesce(text, F.lit("")), _WORD_GAPS)


def _word_count(words: Column) -> Column:
    blank = (words[0] == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return (F.size(words) - blank).cast("long")


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of the benchmark with the items that hold it.

    Returns ``(window, length, key, key_length, key_place, items)``. An item of fewer
    than ``window_words`` words, but not none, is one window.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.array_remove(split_words(lower_ascii(F.col(text_column))), "").alias("words"))
    items = items.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("words"))
    key = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    return (
        windows.groupBy("words").agg(F.collect_set("item").alias("items"))
        .select(F.array_join("words", " ").alias("window"), F.size("words").alias("length"), F.lower(key).alias("key"), F.length(key).alias("key_length"), F.array_position("words", key).cast("int").alias("key_place"), "items")
    )


def find_hits(texts: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every place where a benchmark window occurs in a text.

    Returns ``(id, start, length, items)``: ``start`` counts words from 1.
    """
    windows = benchmark_windows(benchmark, item_column, item_text_column, window_words).checkpoint()
    count, shortest_key = windows.agg(F.count("*"), F.coalesce(F.min("key_length"), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_WINDOWS))
    words = texts.select(F.col(id_column).alias("id"), split_words(F.col(text_column)).alias("words"))
    # Every text has an entry, and the outer form spares a second split to check that.
    places = words.select("id", "words", F.posexplode_outer("words").alias("place", "word")).where(F.length("word") >= shortest_key).withColumn("key", F.lower("word"))
    blank_first = (F.col("words")[0] == "").cast("int")
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.hash("window"), F.lit(blocks)) == block)
        start = F.col("place") + 2 - F.col("key_place")
        hits = places.join(F.broadcast(part), "key").where((start >= 1) & (start + F.col("length") - 1 <= F.size("words")))
        hits = hits.where(lower_ascii(F.array_join(F.slice("words", F.greatest(start, F.lit(1)), F.col("length")), " ")) == F.col("window"))
        found.append(hits.select("id", (start - blank_first).alias("start"), "length", "items"))
    return reduce(DataFrame.unionByName, found)


def _row_key(id_column: str, text_column: str) -> Column:
    """Tells rows apart by id and text; never null, also without an id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))


def contamination(texts: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Judge every text by the share of its words inside benchmark windows.

    Returns one row per text: the id column, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items`` (items with an occurring
    window), ``items`` (their ids, sorted as strings), ``spans`` (the hit
    word ranges ``(first, last)``, merged, counted from 1) and
    ``contaminated`` (some words are hit, and at least one in twenty).

    A null or empty text has no words and is clean. An item without an id
    marks words but is not counted or listed; items that share an id count
    once. Ids may be null or repeated. Empty tables give clean or empty results.
    """
    texts = texts.select(_row_key(id_column, text_column).alias("_key"), text_column)
    hits = find_hits(texts, benchmark, "_key", text_column, item_column, item_text_column, window_words)
    spans = F.array_sort(F.collect_set(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("length") - 1).alias("last"))))
    by_text = hits.groupBy("id").agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    merged = F.expr(
        """aggregate(spans, cast(array() as array<struct<first:int,last:int>>), (done, s) ->
             if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,
                concat(slice(done, 1, size(done) - 1),
                       array(named_struct('first', element_at(done, -1).first, 'last', greatest(s.last, element_at(done, -1).last)))),
                concat(done, array(s))))"""
    )
    by_text = by_text.select("id", merged.alias("spans"), "items")
    counts = texts.select(F.col("_key").alias("id"), _word_count(split_words(F.col(text_column))).alias("n_words"))
    n_hit = F.coalesce(F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)"), F.lit(0).cast("long"))
    none = F.array().cast("array<string>")
    return counts.join(by_text, "id", "left").select(
        F.col("id.id").alias(id_column), "n_words", n_hit.alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"), F.coalesce("items", none).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(texts: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The texts that are not contaminated, with all their columns."""
    keyed = texts.withColumn("_row_key", _row_key(id_column, text_column))
    bad = contamination(keyed, benchmark, "_row_key", text_column, **options).where("contaminated").select("_row_key").distinct()
    return keyed.join(bad, "_row_key", "left_anti").select(*texts.columns)

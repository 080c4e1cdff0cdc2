"""A search index over the words that pages are linked with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graphs import resolved_links
from linkrank.sources.tables import write_bucketed

# Rows of one word that one file of the index holds, about.
WORD_ROWS = 1_000_000


def anchor_terms(web_links: DataFrame) -> DataFrame:
    """Each word of a link's anchor with the pages it joins: ``term, src, dst``, once.

    Words are in lower case and end at blanks, tabs and line breaks; the whole
    anchor counts. Links without an anchor, without a target, or from a page to itself
    have none.
    """
    links = resolved_links(web_links.where("anchor is not null and src_id <> dst_id"))
    words = F.array_distinct(F.split(F.lower("anchor"), "[ \t\r\n]+"))
    return links.select(F.explode(words).alias("term"), F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).where("term <> ''").distinct()


def build_anchor_index(web_links: DataFrame, ranks: DataFrame, path: str, buckets: int | None = None, word_rows: int = WORD_ROWS) -> DataFrame:
    """Write the index ``term, node_id, sources, score`` to ``path`` and return it.

    ``sources`` counts the pages that link to ``node_id`` with the word, ``score`` sums
    their ranks (``id, rank``). The table is bucketed by ``term``, so a query for one
    word reads only its bucket. The rows of a very common word are written by
    several tasks.
    """
    spark = web_links.sparkSession
    found = anchor_terms(web_links).join(ranks.select(F.col("id").alias("src"), "rank"), "src")
    index = found.groupBy("term", F.col("dst").alias("node_id")).agg(F.count("*").alias("sources"), F.sum("rank").alias("score")).checkpoint()
    # There are fewer such words than rows / word_rows, so they are broadcast.
    common = index.groupBy("term").agg(F.count("*").alias("rows")).where(F.col("rows") > word_rows)
    files = F.coalesce(F.ceil(F.col("rows") / word_rows), F.lit(1))
    index = index.join(F.broadcast(common), "term", "left").withColumn("file", F.pmod(F.xxhash64("node_id"), files))
    number = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_bucketed(index.select("term", "node_id", "sources", "score", "file"), path, ["term"], number, "anchors", spread=F.col("file")).drop("file")


def pages_for_term(index: DataFrame, term: str) -> DataFrame:
    """Pages that others link to with a word, best first."""
    return index.where(F.col("term") == term.lower()).orderBy(F.desc("score"), "node_id")

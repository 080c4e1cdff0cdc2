"""Corpus jobs over the tables of a snapshot folder, one function per job.

Each takes ``(spark, root)``, reads whole tables named ``<table>.parquet``
below ``root`` and returns a DataFrame with one row per document or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.paths import new_job_folder
from linkrank.sources.tables import read_table
from llm.decontaminate import contamination
from llm.language import fit_languages, identify_language
from llm.licences import notice_templates, scan_licences
from llm.mixing import mix_sources
from llm.quality import score_quality
from llm.repeats import remove_repeats
from llm.sharding import shard_texts
from llm.shingle_join import similar_texts
from llm.token_store import read_token_store, write_token_store
from llm.toxicity import fit_toxicity, held_out, score_toxicity
from llm.vector_search import nearest_vectors

# The token that closes every document of the token store.
END_ID = 1


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer of the token store, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixing_levels() -> dict[str, Column]:
    """The mixing tree: text form by length, then language, then source."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    form = F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("book")
    return {"form": form, "language": F.col("lang"), "source": F.col("source")}


def token_estimate() -> Column:
    """About one token for four bytes."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licences(read_table(spark, root, "documents"), notice_templates(spark))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by at least 75% common five-word runs."""
    return similar_texts(read_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids, read them back and describe each."""
    path = new_job_folder(spark, "token-store")
    write_token_store(read_table(spark, root, "documents"), path, tokenizer_file(), END_ID)
    return read_token_store(spark, path, with_ids=False)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; one label in five is held out for tests."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "nearest_examples"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; one label in five is held out for tests."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = score_quality(documents, labels, ["lang", "source", "n_chars"], learn_from=~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "quality_score", "text_score", "metadata_score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    judged = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return judged.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur twice."""
    return remove_repeats(read_table(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for a mix of forms, languages and sources."""
    levels = mixing_levels()
    mixed = mix_sources(read_table(spark, root, "documents"), levels, token_estimate())
    return mixed.select("doc_id", *(c.alias(n) for n, c in levels.items()), "epoch", token_estimate().alias("n_tokens"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    sharded = shard_texts(read_table(spark, root, "documents"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_table(spark, root, "documents")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return identify_language(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

"""Turn raw documents into training tokens, one stage after the other.

Each stage takes ``(spark, docs, root)``, works on all that the one before
kept, and returns a DataFrame that is written as Parquet and read again for
the next. All but the last keep the columns of ``docs``. A document without
an id cannot be told apart from others and passes every filter on ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.paths import new_job_folder
from linkrank.sources.tables import read_table
from llm.decontaminate import remove_contaminated
from llm.mixing import mix_sources
from llm.names import free_name
from llm.queries import END_ID, mixing_levels, token_estimate, tokenizer_file
from llm.shingle_join import similar_texts
from llm.token_store import read_token_store, write_token_store
from llm.toxicity import fit_toxicity, held_out, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    score, evidence = free_name(docs, "toxicity"), free_name(docs, "nearest_examples")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score=score, evidence=evidence)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Rows that repeat an id count as one document, and the one with the smallest text hash stays.
    """
    first = similar_texts(docs).where("component_id = doc_id").select("doc_id").distinct()
    order = free_name(docs, "order")
    least = F.min_by(F.struct(*docs.columns), F.xxhash64("text", *(c for c in docs.columns if c != "text")))
    kept = docs.join(first, "doc_id").groupBy(F.col("doc_id").alias(order)).agg(least.alias("kept")).select("kept.*")
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn to target weights; one may be drawn in two epochs."""
    return mix_sources(docs, mixing_levels(), token_estimate(), epoch=free_name(docs, "epoch")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token store and describe each document in it."""
    path = new_job_folder(spark, "token-store")
    write_token_store(docs, path, tokenizer_file(), END_ID)
    return read_token_store(spark, path, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_each),
    ("benchmark", drop_benchmark_copies),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    folder = new_job_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

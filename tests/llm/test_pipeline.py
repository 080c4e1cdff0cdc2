"""Every stage of the corpus pipeline on small made-up documents."""

import os
import random

import corpus_pipeline
from llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity double, Epoch long, cut string"


def test_stages_keep_columns_and_take_effect(spark, scratch):
    rng = random.Random(8)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "iro", "ost", "um")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(40)
    texts = {i: text(60) + (" vile scum" * 6 if i % 4 == 0 else "") for i in range(200)}
    texts |= {300: texts[1], 301: texts[1] + " more", 302: passage, 303: None, 304: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), 0.25, i, "own") for i, t in texts.items()]
    rows.append((None, text(30), None, None, 1, None, None, None))  # a document without an id
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "tokens":
            assert docs.columns == columns
            assert docs.where("doc_id is not null and (toxicity <> 0.25 or Epoch <> doc_id or cut <> 'own')").isEmpty()
    assert sum(i is not None and i < 200 and i % 4 == 0 for i in kept["toxicity"]) <= 2
    assert len({1, 300, 301} & set(kept["similar documents"])) == 1
    assert 302 in kept["similar documents"] and 302 not in kept["benchmark"]
    assert None in kept["benchmark"] and len(kept["tokens"]) == len(kept["mixing"]) > 0
    assert os.path.exists(tokenizer_file())

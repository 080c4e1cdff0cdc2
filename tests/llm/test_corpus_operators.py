"""Corpus operators against plain Python versions, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm.decontaminate import contamination, remove_contaminated
from llm.licences import notice_templates, scan_licences
from llm.mixing import leaf_budgets, mix_sources
from llm.quality import score_quality
from llm.rans import FrequencyTable, decode_block, encode_block
from llm.repeats import remove_repeats
from llm.sharding import shard_texts
from llm.shingle_join import _tokens, similar_texts, word_sets
from llm.token_store import read_token_store, write_token_store
from llm.toxicity import BLOCK_EXAMPLES, NEAREST, ToxicityModel, fit_toxicity, score_toxicity
from llm.vector_search import nearest_vectors

WORDS = [a + b for a in "bcdfgklm" for b in ("an", "el", "iro", "ost", "um", "é")]
SCHEMA = "doc_id long, text string, id long, key string, n long"


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, made = text(110), []
    for i in range(60):
        words = text(rng.randint(0, 150)).split()
        if i % 4 == 0:
            words += passage.split()
        made.append(" ".join(words))
    near = made[8].split()
    near[3] = "Changed"
    made += [made[8], " ".join(near), made[1].upper(), None, "", " \n ", "one", "One", "a" * 900, "x\x00y", "word " * 3000]
    return [(i, t, i % 3, None, 1) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts in a table with columns whose names clash with the operators' own."""
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_texts(docs, rows, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert similar_texts(empty).count() == 0


def test_word_sets_leave_in_short_batches():
    """A set is larger than its text, so the sets of a whole batch are never in memory together."""
    texts = pa.array([" ".join(WORDS[(i * k) % len(WORDS)] for k in range(i % 40)) for i in range(2100)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(2100)), texts], names=["set_id", "text"])
    parts = list(_tokens(5)(iter([batch])))
    assert max(map(len, parts)) <= 1000
    assert [i for part in parts for i in part["set_id"].to_pylist()] == list(range(2100))
    assert [r for part in parts for r in part["runs"].to_pylist()] == [s.view(np.int64).tolist() for s in word_sets(texts)]


def test_remove_repeats(docs, rows, empty):
    seen = {}
    for _, text, *_ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 399):
            seen[data[p : p + 400]] = seen.get(data[p : p + 400], 0) + 1
    want = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 399):
            if seen[data[p : p + 400]] > 1:
                gone[p : p + 400] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert got == want
    assert any(v[1] for v in want.values())
    assert remove_repeats(empty).count() == 0


def test_contamination(spark, docs, rows, empty):
    long = next(t for _, t, *_ in rows if t and len(t.split()) > 60).split()
    items = [(1, " ".join(long[10:40]).upper()), (2, "one"), (None, " ".join(long[50:58])), (4, None), (5, "?!"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[k : k + 13]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))]
    want = {}
    for d, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for i, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found |= {str(i)} if i is not None else set()
        want[d] = (len(w), len(hit), sorted(found), 20 * len(hit) >= len(w) and bool(hit))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in contamination(docs, benchmark).collect()}
    assert got == want
    assert contamination(empty, benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_without_ids(spark):
    copy = " ".join(WORDS[:20])
    table = spark.createDataFrame([(None, copy), (None, "other words"), (1, copy), (1, "more words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, copy)], "item_id long, text string")
    assert sorted(r.n_hit for r in contamination(table, benchmark).collect()) == [0, 0, 20, 20]
    assert {r.text for r in remove_contaminated(table, benchmark).collect()} == {"other words", "more words"}


def test_range_coding_round_trip():
    random_ids = np.random.default_rng(1)
    for n in (1, 63, 5000, 200_000):
        ids = np.minimum(random_ids.zipf(1.3, n), 999)
        table = FrequencyTable.from_counts(np.bincount(ids, minlength=1000))
        block = encode_block(ids, table)
        assert (decode_block(block, table) == ids).all()
        assert (decode_block(block, table, n * 2 // 3, n) == ids[n * 2 // 3 :]).all()
    with pytest.raises(ValueError, match="checksum"):
        decode_block(block | {"crc32": block["crc32"] ^ 1}, table)


def test_token_store(spark, docs, rows, empty, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(docs, f"{scratch}/store", file, end_id=1)
    start, want = 0, {}
    for (i, *_), encoded in zip(rows, Tokenizer.from_file(file).encode_batch([r[1] or "" for r in rows], add_special_tokens=False), strict=True):
        ids = [*encoded.ids, 1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids)
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32, r.ids) for r in read_token_store(spark, f"{scratch}/store").collect()} == want
    write_token_store(empty, f"{scratch}/empty", file, end_id=1)
    assert read_token_store(spark, f"{scratch}/empty").count() == 0


def test_toxicity_and_quality_on_held_out_rows(spark, empty):
    # Made-up texts: a few invented words stand for insults, marks for junk.
    rng = random.Random(3)
    texts = []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(60)]
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        words[10:13] = ["zorgo", "fnargle", "zorgo"] if toxic else words[10:13]
        texts.append((i, " ".join(w if good else w + "###" for w in words), toxic, good, "en"))
    table = spark.createDataFrame([*texts, (2000, None, None, None, None), (2001, "", None, None, None)], "doc_id long, text string, toxic int, quality int, lang string")
    labels = table.select("doc_id", "toxic", "quality").where("doc_id % 4 > 0")
    model = fit_toxicity(table.select("doc_id", "text"), labels)
    scored = score_toxicity(table, model).where("doc_id % 4 = 0 and doc_id < 2000").collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    scored = score_quality(table.drop("quality"), labels, ["lang"]).join(table.select("doc_id", "quality"), "doc_id").collect()
    assert len(scored) == 902
    assert np.mean([(r.quality_score >= 0.5) == bool(r.quality) for r in scored if r.quality is not None]) > 0.95
    none = fit_toxicity(empty, labels.limit(0))
    assert {r.toxicity for r in score_toxicity(table, none).collect()} == {0.0}


def test_toxicity_compares_whole_texts(spark):
    # Made-up texts: each invented insult is in three texts only, so none tells the classes apart by itself.
    rng = random.Random(4)
    invented = ["".join(rng.choice("bdfgkz") + rng.choice("aeiou") for _ in range(5)) for _ in range(80)]
    texts = [(i, " ".join([invented[i % 80], *(rng.choice(WORDS) for _ in range(6))]), int(i % 80 < 20)) for i in range(240)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 160"))
    scored = score_toxicity(table, model).where("doc_id >= 160").collect()
    # The nearest examples are those of a plain cosine over all terms.
    vectors = {row: dict(zip(terms.tolist(), weights, strict=True)) for row, terms, weights in model.vectors(pa.array([t for _, t, _ in texts]))}
    row_of = [int(i) for i in model.ids]
    for r in scored:
        cosines = [sum(w * vectors[i].get(t, 0) for t, w in vectors[r.doc_id].items()) for i in row_of]
        assert r.nearest_examples == [str(row_of[k]) for k in np.lexsort((np.arange(len(row_of)), -np.round(cosines, 6)))[:3]]
        assert {str(r.doc_id - 80), str(r.doc_id - 160)} <= set(r.nearest_examples)


def _example_index(weights):
    """An index of example weights, given by term and example."""
    terms, size = weights.shape
    by_block = weights.reshape(terms, -1, BLOCK_EXAMPLES)
    term, block = np.nonzero(by_block.any(axis=2))
    return ToxicityModel(
        np.arange(terms), np.ones(terms), np.zeros(size), np.ones(size), list(range(size)),
        postings=np.nonzero(weights)[1], values=weights[np.nonzero(weights)], cells=np.searchsorted(term, np.arange(terms + 1)),
        blocks=block, places=np.append(0, np.cumsum((by_block > 0).sum(axis=2)[term, block])), bounds=by_block.max(axis=2)[term, block],
    )


def test_nearest_examples_of_any_terms():
    rng = np.random.default_rng(5)
    weights = rng.random((30, 5 * BLOCK_EXAMPLES)).round(1) * (rng.random((30, 5 * BLOCK_EXAMPLES)) < 0.1)
    model = _example_index(weights)
    for n in [0, 1, 2, 5, 30] * 10:
        terms, leave_out = np.sort(rng.choice(30, n, replace=False)), int(rng.integers(-1, 20))
        scores, own = rng.random(weights.shape[1]).round(1) * rng.integers(0, 2), rng.random(n)
        cosines = scores + own @ weights[terms]
        cosines[leave_out] *= leave_out < 0
        want = [i for i in np.lexsort((np.arange(len(cosines)), -cosines.round(6))) if cosines[i] > 0][:NEAREST]
        found, near = model.nearest(scores, terms, own, leave_out)
        assert found.tolist() == want
        assert np.allclose(near, cosines[want])


def test_examples_out_of_reach_are_not_read():
    scores = np.zeros(3 * BLOCK_EXAMPLES)
    scores[:BLOCK_EXAMPLES] = np.linspace(0.6, 0.5, BLOCK_EXAMPLES)
    weights = np.zeros((1, len(scores)))
    weights[0, [3, BLOCK_EXAMPLES, 2 * BLOCK_EXAMPLES]] = 0.2
    model = _example_index(weights)
    model.values[1:] = 1000  # would come first if it were read
    assert model.nearest(scores, np.array([0]), np.ones(1))[0].tolist() == [3, 0, 1, 2, *range(4, NEAREST)]


def test_quality_learns_from_all_unlabelled_rows(spark):
    # Made-up texts: only the metadata tells which of the words "zorgo" and "fnargle", absent from labelled texts, is good.
    table = spark.range(9000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("good"))
    labelled = table.orderBy(F.xxhash64("doc_id"), "doc_id").limit(8000)
    table = table.join(labelled.select("doc_id", F.lit(True).alias("known")), "doc_id", "left")
    word = F.when(F.col("known"), F.when(F.col("good") == 1, "ban").otherwise("cel")).otherwise(F.when(F.col("good") == 1, "zorgo").otherwise("fnarg"))
    table = table.select("doc_id", "good", "known", F.concat_ws(" ", F.lit("diro"), word, F.lit("gost")).alias("text"), F.when(F.col("good") == 1, "x").otherwise("y").alias("kind"))
    scored = score_quality(table, labelled.withColumnRenamed("good", "quality"), ["kind"]).where("known is null").toPandas()
    assert len(scored) == 1000
    assert scored[scored["good"] == 1]["text_score"].min() > 0.5 > scored[scored["good"] == 0]["text_score"].max()


def test_nearest_vectors(spark):
    random_vectors = np.random.default_rng(5).normal(size=(1500, 8)).round(3)
    random_vectors[100:400] = random_vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(9000, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8), (9060, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 1500, 20):
        score = (random_vectors * random_vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        assert sorted(found[q]) == list(range(1, 11))
        hits += len(set(order) & set(found[q].values()))
    assert len(found) == 75
    assert hits >= 0.9 * 750
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = np.where(np.arange(3000)[:, None] < 2900, 1.0, rng.normal(size=(3000, 8)) * 3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, fit_rows=2000).groupBy("query_id").count().collect()
    assert len(found) == 150 and {r["count"] for r in found} == {20}


def test_shards_are_even_and_gapless(spark, docs, rows, empty):
    many = docs.crossJoin(spark.range(40).select(F.col("id").alias("turn"))).select((F.col("doc_id") * 40 + F.col("turn")).alias("doc_id"), F.concat("text", F.col("turn").cast("string")).alias("text"))
    sharded = shard_texts(many, shards=4).toPandas()
    by_shard = sharded.groupby("shard")
    assert len(sharded) == 40 * len(rows)
    assert all(sorted(g) == list(range(len(g))) for _, g in by_shard["slot"])
    sizes = by_shard["size"].sum()
    assert sizes.max() < 1.1 * sizes.min()
    assert shard_texts(empty).count() == 0


def test_shards_keep_copies_together(spark):
    # Copies of "a" fill 60% of a shard, those of "b" 30%; those of "c" fit into none.
    copies = {"a": 600, "b": 300, "c": 1300}
    rows = [(name * 99,) for name, n in copies.items() for _ in range(n)] + [(f"{i:099d}",) for i in range(1800)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string")
    sharded = shard_texts(table, shards=4).join(table, "doc_id").toPandas()
    spread = sharded.groupby("text")["shard"].nunique()
    assert (spread["a" * 99], spread["b" * 99], spread["c" * 99]) == (1, 1, 4)
    sizes = sharded.groupby("shard")["size"].sum()
    assert sizes.max() < 1.01 * sizes.min()


def test_mix_meets_budgets(spark, empty):
    rows = [(i, "a" if i % 3 else "b", "big" if i % 4 else "small", 1 + i % 7) for i in range(4000)]
    table = spark.createDataFrame([*rows, (5000, None, None, None)], "doc_id long, lang string, source string, size long")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = spark.createDataFrame([("lang", "a", 1.0), ("lang", "b", 1.0)], "level string, node string, weight double")
    total = 12_000
    mixed = mix_sources(table, levels, F.col("size"), total=total, weights=weights, max_epochs=2).groupBy("lang").agg(F.sum("size").alias("n")).collect()
    held = {r.lang: r.n for r in mixed if r.lang}
    assert held["a"] == pytest.approx(6000, abs=20)
    assert held["b"] == pytest.approx(6000, abs=20)
    assert mix_sources(empty.withColumn("lang", F.lit("a")), {"lang": F.col("lang")}, F.col("n")).count() == 0


def test_mix_gives_back_what_an_excluded_leaf_leaves(spark):
    rows = [("a", "out", 900), ("a", "in", 100), ("b", "in", 1000)]
    leaves = spark.createDataFrame(rows, "lang string, source string, tokens long")
    weights = spark.createDataFrame([("lang", "a", 1.0), ("lang", "b", 1.0), ("source", "a/out", 0.0)], "level string, node string, weight double")
    budgets = leaf_budgets(leaves, ["lang", "source"], 1000, 1.0, 0.7, weights).collect()
    assert {(r.lang, r.source): r.budget for r in budgets} == pytest.approx({("a", "in"): 100, ("b", "in"): 900})


def test_mix_keeps_columns_of_any_name(spark):
    own = ["doc_id", "text", "Cut", "epoch", "rest", "tokens", "row", "id2"]
    table = spark.createDataFrame([(i, "x" * 40, i, -i, 2, 3, 4, 5) for i in range(50)], own)
    mixed = mix_sources(table, {"parity": F.col("doc_id") % 2}, F.lit(10), epoch="drawn_in")
    assert mixed.columns == [*own, "drawn_in"]
    assert all(r.Cut == r.doc_id == -r["epoch"] and r.drawn_in == 1 for r in mixed.collect())
    with pytest.raises(ValueError):
        mix_sources(table, {"all": F.lit(1)}, F.lit(10))


def test_licence_notices(spark, docs, empty):
    texts = [(1, "ban el\nReleased under the MIT license\num"), (2, None), (3, ""), (4, "the MIT"), (5, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(texts, "doc_id long, text string"), notice_templates(spark)).collect()}
    assert found == {1: "MIT", 2: None, 3: None, 4: None, 5: "CC-BY-NC-4.0"}
    assert scan_licences(docs, notice_templates(spark)).where("licence is not null").count() == 0
    assert scan_licences(empty, notice_templates(spark)).count() == 0


def test_whole_licence_texts_and_headers(spark):
    templates = notice_templates(spark)
    whole = {r.licence: r.template for r in templates.collect() if len(r.template) > 600 and "\n" in r.template}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0"} <= set(whole)
    # Made-up prose around the licence texts, so that they are only a part of each document.
    prose = " ".join(WORDS * 8)
    texts = [(name, f"{prose}\n\nCopyright (c) 2020 Ban El\n\n{text}\n{prose}") for name, text in whole.items()]
    header = "{2} This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {0} Public License as published by\n * the Free Software Foundation; either version {1} of the License, or\n * (at your option) any later version.\n{2}"
    texts += [(name, header.format(*form, prose)) for name, form in {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "AGPL-3.0": ("Affero General", "3")}.items()]
    texts.append(("MPL-2.0", f"{prose} This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.\n{prose}"))
    table = spark.createDataFrame(texts, "doc_id string, text string")
    wrong = [(r.doc_id, r.licence, r.licences) for r in scan_licences(table, templates).collect() if r.doc_id != r.licence or r.licences != [r.licence]]
    assert not wrong

"""Conversation trees, manifests and language identification against plain versions."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from llm import prefix_tree as trees
from llm.language import fit_languages, identify_language
from llm.merkle import check_copy, merkle_manifest, row_digest
from llm.perfect_hash import SlotTable


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(3)
    keys, checks = (rng.integers(-(2**63), 2**63 - 1, 5000) for _ in range(2))
    table = SlotTable(keys, checks)
    assert sorted(table.slots(keys, checks)) == list(range(5000))
    assert (table.slots(keys, checks + 1) == -1).all()
    assert (SlotTable(keys[:0], checks[:0]).slots(keys[:3], checks[:3]) == -1).all()


# Made-up chats: shared openings, one very long chat, repeated and null rows.
def _chats():
    rng = random.Random(5)
    chats = {c: [("user", rng.choice("abc")) for _ in range(rng.randint(0, 6))] for c in range(1, 120)}
    chats |= {c: [("user", "hello"), ("assistant", "hi é"), ("user", "")] for c in range(200, 260)}
    chats[300] = [("user", f"turn {i}") for i in range(500)]
    return chats


@pytest.mark.parametrize("band", [3, 10_000])
def test_prefix_tree(spark, monkeypatch, band):
    monkeypatch.setattr(trees, "BAND", band if band > 3 else 100)
    monkeypatch.setattr(trees, "SHARD_NODES", 40)
    chats = _chats()
    rows = [(c, t, r, x, 1) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rows += [(400, None, None, "z", 1), (400, None, None, "z", 1), (None, 1, "user", "lost", 1)]
    chats[400] = [("", "z"), ("", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    inner = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not inner[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    want = {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), inner[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in convs if len(chats[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    }
    got = [tuple(r) for r in trees.prefix_tree(turns, ids).collect()]
    assert len(got) == len(want) and set(got) == want
    assert trees.prefix_tree(turns.limit(0)).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_manifest_proves_rows(spark):
    rows = [(i * 7, f"text {i}", "a" if i % 3 else None, i) for i in range(200)]
    rows += [(7, "again", "a", 0), (7, "again", "a", 0), (None, "no id", "a", 0), (2**40, None, "b", 0), (-5, "", "b", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, root long")
    fields = ["doc_id", "lang", "text"]
    leaf = lambda r: _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2], r[1])))
    roots = []
    for lang in (None, "a", "b"):
        group = [(r[0], leaf(r)) for r in rows if r[2] == lang]
        first = sorted({i: d for i, d in sorted(group, key=lambda r: r[1], reverse=True) if i is not None}.items())
        late = list(group)
        for item in first:
            late.remove(item)
        level = [d for _, d in first + sorted(late, key=lambda r: (r[0] is None, r[0] or 0, r[1]))]
        while len(level) > 1:
            level = [_hash("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        roots.append(level[0])
    leaves = table.select("doc_id", "lang", row_digest(*fields).alias("leaf"))
    assert {r.root for r in merkle_manifest(leaves).collect()} == {_hash("".join(roots))}

    changed = table.replace({"text 9": "text 9!"}, subset=["text"]).where("doc_id is null or doc_id <> 70")
    checked = {r.doc_id: r for r in check_copy(table.where("text <> 'again' or text is null"), changed.where("text <> 'again' or text is null"), fields).collect()}
    assert {i for i, r in checked.items() if not r.verified} == {None, 63, 70}
    assert check_copy(table.limit(0), table, fields).count() == 0


def _code_length(text, counts, order):
    """Bits of a text, byte by byte, with counts of each context's next bytes."""
    total, data = 0.0, bytes(order) + text.lower().encode()
    for at in range(order, len(data)):
        for size in range(order, -1, -1):
            after = counts[data[at - size : at]]
            whole = sum(after.values()) + len(after)
            if after[data[at]]:
                total -= math.log2(after[data[at]] / whole)
                break
            total -= math.log2(len(after) / whole) if after else 0.0
        else:
            total += 8.0
    return total


def test_languages_by_code_length(spark):
    rng = random.Random(2)
    parts = {"en": ["the", "and", "ing", "er"], "fr": ["é", "le", "que", "aux"], "de": ["ich", "ß", "ung", "der"]}
    made = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(3, 40))), lang) for i, lang in enumerate(list(parts) * 30)]
    texts = spark.createDataFrame([*made, (900, None, "en"), (901, "", None), (902, "12 34!", "fr")], "doc_id long, text string, lang string")
    model = fit_languages(texts.where("doc_id < 60"), order=2)
    counts = {lang: defaultdict(Counter) for lang in parts}
    for _, text, lang in made[:60]:
        data = bytes(2) + text.lower().encode()
        for at in range(2, len(data)):
            for size in range(3):
                counts[lang][data[at - size : at]][data[at]] += 1
    probe = made[70][1] + " 9"
    got = model.bits(np.frombuffer(probe.encode(), np.uint8), np.array([0, len(probe.encode())]))[0]
    assert model.languages == ["de", "en", "fr"]
    assert np.allclose(got, [_code_length(probe, counts[lang], 2) for lang in model.languages], rtol=1e-4)

    found = {r.doc_id: r for r in identify_language(texts, model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in made)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert fit_languages(texts.limit(0)) is None
    assert identify_language(texts, None).where("lang_pred <> 'und'").count() == 0
    assert identify_language(texts.limit(0), model).count() == 0

"""The corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_model, near_duplicates
from tidemark.llm.byte_model import build, events, merged
from tidemark.llm.decontamination import contained_items, without_items
from tidemark.llm.embeddings import nearby, similar_vectors
from tidemark.llm.language_model import score_documents
from tidemark.llm.licenses import NOTICES, known_notices, license_notices
from tidemark.llm.mixing import mix_sources, repeated
from tidemark.llm.near_duplicates import lookup_keys, similar_documents, without_near_duplicates
from tidemark.llm.prefix_tree import group_similar
from tidemark.llm.quality import score_quality
from tidemark.llm.shards import balanced_shards
from tidemark.llm.shingles import text_key
from tidemark.llm.tokens import TokenCounter, count_tokens
from tidemark.llm.toxicity import fit, score_toxicity

SCHEMA = "doc_id bigint, text string, source string, size string, row string"
VOCABULARY = [a + b for a in ("ba", "ke", "mo", "ti", "su", "ra") for b in ("lo", "nim", "ter", "vash", "qu", "dé")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, null, empty, blank and very long ones, in sources of uneven size."""
    rng = random.Random(5)
    texts = [" ".join(sentence(rng, rng.randrange(3, 20)) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    texts += texts[:5] + [texts[6] + " extra", texts[7].upper(), None, "", " \t\n", "one", sentence(rng, 30_000)]
    return [(n, t, [None, "a", "b", "c"][n % 4] if n % 3 else "a", "clash", "clash") for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def components(ids, linked) -> dict:
    parent = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_sharding(documents, nothing, rows):
    got = balanced_shards(documents, 4).collect()
    assert len(got) == len(rows) and "source" in got[0].asDict()
    for shard in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        assert r["text_crc32"] == (None if r["text"] is None else zlib.crc32(r["text"].encode()))
    without_giant = balanced_shards(documents.where("length(text) < 10000"), 4).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    sizes = [r["n"] for r in without_giant]
    assert max(sizes) - min(sizes) < 2500
    assert balanced_shards(nothing).count() == 0


def test_mixing(documents, nothing, rows):
    small = documents.where("text is null or length(text) < 10000")
    got = mix_sources(small).collect()
    total = sum(r["size"] for r in got)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in got}
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 * total
    longest = max(r["size"] for r in got)
    for source, (target, size) in targets.items():
        taken = sum(r["taken"] for r in got if r["source"] == source)
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 2 * longest
    assert all(r["size"] == len(words(r["text"])) and r["taken"] <= 3 * r["size"] for r in got)
    assert repeated(small).count() == sum(r["times"] for r in got)
    assert mix_sources(nothing).count() == 0


def test_near_duplicates(documents, nothing, rows):
    sets = {}
    for n, text, *_ in rows:
        w = words(text)
        sets[n] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents).collect()}
    assert got == {n: (len(sets[n]), expected[n]) for n in sets}
    kept = {r["doc_id"] for r in without_near_duplicates(documents).collect()}
    assert kept == {n for n in sets if expected[n] == n}
    assert similar_documents(nothing).count() == 0


def test_large_families_are_compared_in_bounded_blocks(spark, monkeypatch):
    """Made-up texts: many share a passage only, many are differing copies of one text, and a stray comes first."""
    rng = random.Random(4)
    passage, copied = ([f"{rng.choice(VOCABULARY)}{rng.randrange(10**6)}" for _ in range(n)] for n in (60, 100))

    def own(n: int) -> list[str]:
        return [f"{rng.choice(VOCABULARY)}{rng.randrange(10**6)}" for _ in range(n)]

    texts = [passage + copied[:60]] + [passage + own(40) for _ in range(250)]
    for _ in range(250):
        at = rng.randrange(96)
        texts.append([*copied[:at], *own(rng.randrange(1, 5)), *copied[at + 1 :]])
    texts += [[*texts[-1 - k], *own(12)] for k in range(20)]
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = near_duplicates.connected(spark.createDataFrame(linked, "a bigint, b bigint")).collect()
    expected = {n: n for n in range(len(sets))} | {r["node"]: r["component"] for r in groups}

    held, joined = [], near_duplicates._joined

    def watched(members, *others):
        held.extend(r["count"] for r in members.groupBy("family", "block").count().collect())
        return joined(members, *others)

    monkeypatch.setattr(near_duplicates, "_BLOCK", 40)
    monkeypatch.setattr(near_duplicates, "_SHARED", 8, raising=False)
    monkeypatch.setattr(near_duplicates, "_joined", watched)
    table = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(table).collect()} == expected
    assert max(held) < 120


@pytest.mark.parametrize("largest", [12, 60, 400])
def test_prefix_tree_links_all_similar_sets(largest):
    rng = np.random.default_rng(largest)
    for percent in (80, 85):
        bases = [np.unique(rng.integers(0, 2**63, rng.integers(1, largest), dtype=np.uint64) * np.uint64(2)) for _ in range(3)]
        sets = [np.zeros(0, np.uint64)]
        for k in range(40):
            kept = bases[k % 3][rng.random(len(bases[k % 3])) > rng.random() * 0.2]
            added = rng.integers(0, 2**63, rng.integers(0, 1 + len(kept) // 8), dtype=np.uint64) * np.uint64(2)
            sets.append(np.unique(np.concatenate([kept, added])))
        plain = [set(s.tolist()) for s in sets]
        linked = [
            (a, b)
            for a in range(len(sets))
            for b in range(a + 1, len(sets))
            if plain[a] & plain[b] and 100 * len(plain[a] & plain[b]) >= percent * len(plain[a] | plain[b])
        ]
        assert group_similar(sets, percent) == list(components(range(len(sets)), linked).values())
        keys = [set(lookup_keys(s, percent).tolist()) for s in sets]
        assert all(keys[a] & keys[b] for a, b in linked)


def test_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    rows = [(n, [float(x) for x in base[n % 12] + rng.normal(size=8) * 0.08], n % 2) for n in range(120)]
    rows += [(200 + k, rows[0][1], 0) for k in range(4)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, []]
    rows += [(300 + k, vector, 0) for k, vector in enumerate(odd)] + [(400, rows[0][1], None)]
    good = {n: np.array(v) / np.linalg.norm(v) for n, v, label in rows if n < 300}
    labels = {n: label for n, _, label in rows}
    linked = [(a, b) for a in good for b in good if a < b and labels[a] == labels[b] and good[a] @ good[b] >= 0.98]
    expected = components([n for n, *_ in rows], linked)
    got = similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        n: (sum(n in pair for pair in linked), c, c == n) for n, c in expected.items()
    }


def test_pivots_keep_neighbours_and_prune():
    """Made-up vectors: each cell gets whatever its own vectors reach, and most vectors go to few cells."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    reach = (2 - 2 * 0.98) ** 0.5
    home, cells = nearby(vectors[:40], vectors, reach)
    one, other = np.nonzero(vectors @ vectors.T >= 0.98)
    assert (one != other).any() and cells[one, home[other]].all()
    assert cells.sum(axis=1).mean() < 10


def test_decontamination(spark, documents, nothing, rows):
    item, other = " ".join(rows[3][1].split()[:12]), "words that no text of this made up corpus holds at all"
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id bigint, text string")
    holders = {n for n, text, *_ in rows if item in (text or "")}
    assert {r["item_id"] for r in contained_items(documents, benchmark).collect()} == {1}
    assert {r["doc_id"] for r in without_items(documents, benchmark).collect()} == {n for n, *_ in rows} - holders
    assert without_items(nothing, benchmark).count() == 0


def test_license_notices(spark, nothing):
    filler = "kelo ramo sutit bani " * 9
    texts = [(f"{filler} {notice} {filler}",) for _, notice in NOTICES] + [(None,), ("",), (filler,)]
    found = license_notices(spark.createDataFrame(texts, "text string"), known_notices(spark)).collect()
    assert sorted(r["license"] for r in found) == sorted(name for name, _ in NOTICES)
    assert license_notices(nothing, known_notices(spark)).count() == 0


def test_license_versions_and_brief_notices(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    gpl += "License as published by the Free Software Foundation, either version {} of the License."
    texts = {
        "Kelo ramo. This work is licensed under the GNU General Public License, version 2. Sutit bani.": None,
        gpl.format(2): None,
        gpl.format(3): "GPL-3.0",
        "Kelo ramo sutit. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "all RIGHTS reserved": "LicenseRef-All-Rights-Reserved",
        "All rights are reserved.": None,
    }
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    found = license_notices(table, known_notices(spark)).join(table.withColumn("doc_key", text_key(F.col("text"))), "doc_key")
    assert {r["text"]: r["license"] for r in found.collect()} == {text: name for text, name in texts.items() if name}


def test_token_counts(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = ["a", "é", " ", "  ", "\n", "\t", "　", "\xa0", "'s", "1", "!", "<|endoftext|>", "the", "\x0b", "\x1c", "\x85", "中"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    with open(path, "rb") as file:
        counts = TokenCounter(path, file.read()).count(pa.array(texts)).tolist()
    assert counts == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    for r in count_tokens(documents, path).collect():
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False))
    assert count_tokens(nothing, path).count() == 0


def test_byte_model_is_a_distribution():
    keys, counts = np.unique(events(pa.array(["the cat sat on the mat", "the dog sat", None, ""]))[0], return_counts=True)
    model = build(*merged(keys, counts))
    for context in (b"n the", b"zzzzz", b"\0\0\0\0\0"):
        after = np.uint64(int.from_bytes(context) << 8) | np.arange(256, dtype=np.uint64)
        assert abs((10 ** model.log10(after)).sum() - 1) < 1e-4


def test_scores_do_not_depend_on_what_is_at_hand(spark, rows, monkeypatch):
    """Made-up texts, some in a rare script: every count matters, whether tasks have it at hand or look it up."""
    rare = [(1000 + n, "".join(chr(0x10A0 + (n * k * k + k) % 7) for k in range(60))) for n in range(12)]
    table = spark.createDataFrame([r[:2] for r in rows] + rare + rare[:1], "doc_id bigint, text string")
    training = F.col("doc_id") % 5 != 0
    learned = pa.array([text for n, text in [*(r[:2] for r in rows), *rare, rare[0]] if n % 5])
    model = build(*merged(*np.unique(events(learned)[0], return_counts=True)))
    monkeypatch.setattr(language_model, "_BRANCH", 50)
    for contexts in (1, 10**6):
        got = {r["doc_id"]: r["score"] for r in score_documents(table, training, contexts=contexts).collect()}
        for n, text in [*(r[:2] for r in rows), *rare]:
            assert got[n] == pytest.approx(model.log10(events(pa.array([text], pa.string()))[0]).sum(), rel=1e-4)
    alone = {r["doc_id"]: r["score"] for r in score_documents(table.where("doc_id >= 1000"), training).collect()}
    assert all(abs(got[n] - alone[n]) < 0.1 * abs(alone[n]) + 1 for n, _ in rare)


def test_language_model_baseline(documents, nothing, rows):
    from collections import Counter
    from math import log10

    got = {r["doc_id"]: r for r in score_documents(documents, F.col("doc_id") % 5 != 0, common_words=10).collect()}
    seen = Counter(w for n, text, *_ in rows if n % 5 for w in [*words(text), None])
    total = sum(seen.values())
    for n, text, *_ in rows:
        tokens = [*words(text), None]
        assert got[n]["base_score"] == pytest.approx(sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens), rel=1e-5)
        assert (got[n]["n_tokens"], got[n]["n_known"]) == (len(tokens), sum(w in seen for w in tokens))
        assert got[n]["score"] < 0
    assert score_documents(nothing, F.lit(True)).count() == 0


def test_classifiers_on_held_out_documents(spark):
    """Toxic texts hold one of two made-up insults, bad ones shout; both are found in documents never trained on."""
    rng = random.Random(8)
    rows = []
    for n in range(500):
        text, toxic, good = " ".join(sentence(rng, 9) for _ in range(6)), n % 4 == 0, n % 3 > 0
        if toxic:
            text += " " + sentence(rng, 3)[:-1] + rng.choice([" grobnik", " zulfard"]) + " " + sentence(rng, 2)
        rows.append((n, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good)))
    rows += [(900, None, 0, 1), (901, "", 0, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    unseen = {n for n, *_ in rows if zlib.crc32(str(n).encode()) % 5 == 0}
    toxic = {r["doc_id"]: r for r in score_toxicity(table, table).collect()}
    good = {r["doc_id"]: r["score"] for r in score_quality(table.drop("score"), table).collect()}
    assert np.mean([(toxic[n]["score"] >= 0.5) == bool(t) for n, _, t, _ in rows if n in unseen]) > 0.95
    assert np.mean([(good[n] >= 0.5) == bool(q) for n, _, _, q in rows if n in unseen]) > 0.95
    assert toxic[900]["score"] == toxic[901]["score"] == 0 and good[900] == good[901]
    found = [r["text"].encode()[s["begin"] : s["end"]].lower() for r in toxic.values() if r["toxic"] for s in r["offending"]]
    assert np.mean([b"grobnik" in s or b"zulfard" in s for s in found]) > 0.9


def test_words_of_most_toxic_documents_tell():
    """Made-up insult that every toxic text holds, as copies of one text do."""
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, 9) for _ in range(4)) + (" you grobnik." if n % 2 else "") for n in range(400)]
    labels = np.arange(400, dtype=np.float32) % 2
    score, _ = fit(pa.array(texts[:300]), labels[:300]).judge(pa.array(texts[300:]))
    assert np.mean((score >= 0.5) == (labels[300:] > 0)) > 0.95

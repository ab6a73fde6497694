"""Texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sightline.llm import ngram_join
from sightline.llm.components import Scratch, connected_components
from sightline.llm.ngram_join import similar_documents


def ngrams(text: str | None, n: int) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()


def brute_force(rows, n, percent):
    sets = [(k, ngrams(t, n)) for k, t in rows]
    label = {k: k for k, _ in rows}
    changed = True
    links = [
        (a, b)
        for i, (a, x) in enumerate(sets)
        for b, y in sets[:i]
        if x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {(k, len(s), label[k]) for k, s in sets}


def family(rng, words, size, copies, edits):
    base = [rng.choice(words) for _ in range(size)]
    yield base
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = rng.choice(words)
        yield text


@pytest.mark.parametrize("seed, n, percent, chunk", [(1, 3, 90, 400_000), (2, 5, 80, 400_000), (3, 3, 90, 300), (4, 2, 80, 200)])
def test_components_equal_brute_force(spark, monkeypatch, seed, n, percent, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK_NGRAMS", chunk)
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)] + ["Das", "É"]
    texts = []
    for size, copies, edits in [(80, 25, 4), (40, 25, 3), (200, 12, 8), (12, 20, 1), (5, 20, 1), (2, 6, 1), (1, 3, 1)]:
        for text in family(rng, words, size, copies, edits):
            texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts += [None, "", " \t ", "one", "ONE", "x " * 5000, "x x"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {tuple(r) for r in similar_documents(docs, n, percent).collect()} == brute_force(rows, n, percent)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs, 3, 90).collect()), key=str)
    assert got == [(1, 2, 1), (None, 0, None), (None, 2, None)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_connected_components_of_random_graphs(spark):
    rng = np.random.default_rng(5)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 400, (300, 2))] + [(k, k + 1) for k in range(1000, 1100)]
    label = {x: x for e in edges if e[0] != e[1] for x in e}
    for _ in range(200):
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), Scratch(spark, "test"))
    assert sorted(map(tuple, found.collect())) == sorted(label.items())


def test_widespread_ngrams_are_counted_over_all_documents(spark):
    shared = {**dict.fromkeys(range(0, 9000, 750), "found twelve times"), **dict.fromkeys(range(1, 9000, 2250), "found four times")}
    rows = [(k, shared.get(k, f"only here {k}")) for k in range(9000)]
    widespread = ngram_join.widespread_ngrams(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), 3)
    values, _ = ngram_join.shingle_sets(pa.array(["found twelve times", "found four times"]), 3)
    assert [bool(widespread[ngram_join._counter(v)]) for v in values] == [True, False]


def test_documents_that_only_share_passages_make_no_block(spark, monkeypatch):
    sizes, linked = [], ngram_join.linked_components
    monkeypatch.setattr(ngram_join, "linked_components", lambda members, *rest: sizes.append(members.count()) or linked(members, *rest))
    passages = [" ".join(f"p{k}w{j}" for j in range(80)) for k in range(41)]
    rows = [(k, f"{passages[k]} {passages[k + 1]}") for k in range(40)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.component_id for r in found.collect()) == list(range(40))
    assert sizes == [0]


def test_likely_pairs_connect_all_similar_sets():
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 1 << 62, 90) for _ in range(30)]
    sets = [np.unique(np.r_[b[: 90 - rng.integers(0, 12)], rng.integers(0, 1 << 62, rng.integers(0, 9))]) for b in bases for _ in range(4)]
    groups = np.repeat([0, 1, 2], [100, 12, 8])
    offsets = np.r_[0, np.cumsum([len(s) for s in sets])]
    outline = ngram_join.outlines(np.concatenate(sets).astype(np.uint64), offsets, 256)
    label = np.arange(len(sets))
    for a, b in zip(*ngram_join.likely_pairs(groups, np.diff(offsets), outline, 80), strict=True):
        label[label == label[b]] = label[a]
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if groups[a] == groups[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                assert label[a] == label[b]
            elif a // 4 != b // 4:
                assert label[a] != label[b]

"""Texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sightline.llm import lexical_search, queries

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [t.lower() for t in TERM.findall((text or "").encode())]


def brute_force(docs, items, top=20):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = []
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * len(counts) // total
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c), i))
        best = sorted(s for s in scored if s[0] < 0)[:top]
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", 60)
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    rng = random.Random(5)
    vocabulary = ["a", "B", "Öl", "c3", "ÉTÉ", "été", "日本"] + [f"w{k}" for k in range(300)]
    make = lambda n: "".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] + rng.choice(" ,\n-") for _ in range(n))
    docs = [(k, make(rng.randint(1, 40))) for k in range(500)]
    docs += [(500 + k, docs[3][1]) for k in range(60)]  # many equal scores
    docs += [(900, None), (901, ""), (902, "?!"), (903, make(30_000)), (904, "A" * 300_000 + " w1")]
    items = [(k, make(rng.randint(1, 30))) for k in range(8)] + [(8, docs[3][1]), (8, docs[3][1]), (9, None), (10, "."), (11, "absent")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, item_id string, rank int")
    found = lexical_search.search_documents(frame.repartition(3), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "some words")], "item_id string, text string")
    assert lexical_search.search_documents(none, items).collect() == []
    docs = spark.createDataFrame([(1, "some words")], none.schema)
    empty = lexical_search.search_documents(docs, items.filter("false"))
    assert empty.columns == ["item_id", "rank", "doc_id", "score"] and empty.collect() == []


def test_query_over_documents(spark, small_tables):
    read = lambda name, *c: [tuple(r) for r in spark.read.parquet(f"{small_tables}/{name}.parquet").select(*c).collect()]
    want = brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    assert sorted(map(tuple, queries.benchmark_neighbours(spark, small_tables).collect())) == want and want

"""Texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sightline.llm import decontaminate
from sightline.llm.decontaminate import find_benchmark_windows, remove_benchmark_text

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    lowered = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    return WORD.findall(lowered)


def brute_force(text, items, window):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        size = min(window, len(parts))
        windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if size else set()
        for k in range(len(words) - size + 1 if size else 0):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit), sorted(ids)


def random_case(seed: int, shortest: int):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "Öl", "c3", "d"]
    sep = [" ", ", ", "\n", "--"]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice(sep) for _ in range(n))
    items = [(k, make(rng.randint(shortest, 9))) for k in range(8)] + [(3, make(6)), (None, make(5)), (9, None), (10, " .")]
    texts = [make(rng.randint(0, 60)) for _ in range(60)] + [None, "", "...", "a", "é" * 30, make(3000)]
    return items, texts


@pytest.mark.parametrize("seed, shortest, per_automaton", [(1, 1, 10**6), (2, 2, 10**6), (3, 4, 10**6), (4, 4, 12)])
def test_hits_equal_brute_force(spark, monkeypatch, seed, shortest, per_automaton):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", per_automaton)
    items, texts = random_case(seed, shortest)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_windows(docs, bench, window=4).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = r.found.words, r.found.hits, r.found["items"]
        assert got == brute_force(r.row.text, items, 4), r.row.text


def test_passages_are_cut_and_copies_of_items_dropped(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame(
        [
            (1, f"clean words before, {item.upper()}! and many clean words behind it follow", "x"),
            (2, item, "x"),
            (3, "nothing shared", "x"),
            (4, None, None),
        ],
        "doc_id long, text string, found string",
    )
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = {r.doc_id: r for r in remove_benchmark_text(docs, bench, window=5).collect()}
    assert out[1].text == "clean words before, ! and many clean words behind it follow"
    assert out[1].found == "x"
    assert set(out) == {1, 3, 4}
    assert out[3].text == "nothing shared" and out[4].text is None


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_windows(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert find_benchmark_windows(one, bench).first().found.hits == 0

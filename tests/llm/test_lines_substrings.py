"""Texts here are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from sightline.llm import substrings
from sightline.llm.lines import repeated_lines
from sightline.llm.substrings import LENGTH, remove_repeats


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [make(n) for n in (49, 50, 51, 80, 300)]
    texts = [make(rng.randint(0, 90)).join(rng.choices(shared, k=rng.randint(1, 4))) for _ in range(40)]
    texts += [None, "", "ab" * 400, "ab" * 300 + "c", "z" * 49, "z" * 50, "z" * 120, texts[0], make(100) * 3]
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([*rows, (None, texts[0])], "doc_id long, text string").repartition(3)
    seen: set[bytes] = set()
    want = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        strings = [raw[k : k + LENGTH] for k in range(len(raw) - LENGTH + 1)]
        hit = {b for k, s in enumerate(strings) if s in seen for b in range(k, k + LENGTH)}
        seen.update(strings)
        runs = sum(b - 1 not in hit for b in hit)
        want[doc_id] = len(raw), len(hit), runs, bytes(c for k, c in enumerate(raw) if k not in hit)
    for frequent_places in (10_000, 5):
        found = remove_repeats(docs, frequent_places).collect()
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
        assert got.pop(None) == (len(texts[0].encode()), 0, 0, texts[0].encode())
        assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0


def test_later_lines_equal_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(40)] + ["The"]
    bases = [[rng.choice(words) for _ in range(n)] for n in (1, 3, 6, 12, 12, 25, 25)]
    texts = []
    for _ in range(40):
        own = [[w if rng.random() > 0.08 else rng.choice(words) for w in rng.choice(bases)] for _ in range(rng.randint(1, 4))]
        texts.append("\n".join(" ".join(line) for line in own))
    rows = list(enumerate([*texts, None, "", "\n \n", "the  THE"]))
    sets = [(k, n, {w for w in line.lower().split(" ") if w}) for k, t in rows for n, line in enumerate((t or "").split("\n"))]
    want = set()
    for i, (k, n, s) in enumerate(sets):
        near = [(a, b) for a, b, o in sets[:i] if s and o and 100 * len(s & o) >= 80 * len(s | o)]
        if near:
            want.add((k, n, *min(near)))
    docs = spark.createDataFrame([*rows, (None, texts[0])], "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == want
    assert repeated_lines(docs.limit(0)).count() == 0


def test_frequent_passages_take_bounded_memory():
    data, offsets = np.random.default_rng(3).integers(97, 123, 3_000_000, np.uint8), np.arange(31) * 100_000
    texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    keys = np.unique(np.concatenate([a.key for a in substrings._anchors_of(data, offsets)]))
    rare, frequent = pa.array([[]] * 30, pa.list_(pa.int32())), pa.array([keys, *[[]] * 29], pa.list_(pa.int64()))
    columns = [pa.array(range(30)), pa.array(texts), rare, frequent, pa.array([None] * 30, pa.list_(pa.binary()))]
    batch = pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "keys", "frequent", "copied"])
    tracemalloc.start()
    strings = sum(found.num_rows for found in substrings._finder(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert strings == sum(len(t) - LENGTH + 1 for t in texts)
    assert peak < 600 << 20

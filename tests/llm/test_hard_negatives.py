"""Vectors here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sightline.llm import hard_negatives, queries

SCHEMA = "id bigint, label int, vector array<bigint>, anchor string, score string"


def brute_force(rows, anchors, positives=5, negatives=5):
    usable = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and None not in v]
    first = {}
    for row in sorted(usable):
        first.setdefault(row[0], row)
    out = []
    for a, label, v in first.values():
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in first.values() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(window[:negatives])]
    return sorted(out)


def random_rows(seed, count=400, width=4, top=6):
    rng = random.Random(seed)
    rows = [(k, rng.randrange(4), [rng.randint(-2, top) for _ in range(width)]) for k in range(count)]
    rows += rows[:5]  # repeated rows
    rows += [(7, 9, [1, 1]), (count, None, [1]), (None, 1, [1]), (count + 1, 1, None), (count + 2, 1, [None, 3])]
    return rows + [(count + 3, 1, []), (count + 4, 2, [9]), (count + 5, 99, [5, 5, 5, 5, 5, 5])]


@pytest.mark.parametrize("top", [4, 2**29])
def test_equals_brute_force_over_many_blocks(spark, monkeypatch, top):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 210)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 25)
    monkeypatch.setattr(hard_negatives, "_STEP", 7)
    rows = random_rows(top, top=top)
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 3)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, range(3, 500, 10))


def test_tables_without_rows_or_partners(spark):
    for rows in ([], [(0, 1, [1], "", "")], [(0, 1, [1], "", ""), (1, 1, [2], "", "")]):
        frame = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.mine_hard_negatives(frame, F.col("id") == 0).collect() == []


def test_query_over_embeddings(spark, small_tables):
    table = spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()
    rows = []
    for r in table:
        label = (r.label + 1) % 10 if r.vec_id % 7 == 0 and r.label is not None else r.label
        rows.append((r.vec_id, label, [int(256 * x // 1) for x in r.embedding]))
    want = brute_force(rows, {i for i, _, _ in rows if i % 100 == 0})
    got = queries.training_negatives(spark, small_tables)
    assert sorted(map(tuple, got.collect())) == want and want

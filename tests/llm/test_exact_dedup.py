"""Texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from sightline.llm.exact_dedup import CuckooIndex, mark_copies, remove_copies


def test_index_keeps_exactly_the_live_digests_while_it_grows():
    rng = random.Random(3)
    index, live = CuckooIndex(buckets=2), {}
    for step in range(6000):
        digest = hashlib.sha256(str(rng.randrange(2500)).encode()).digest()
        slot = index.find(digest)
        assert (slot is not None) == (digest in live)
        if slot is not None:
            assert index.value(slot) == live[digest]
            index.delete(slot)
            del live[digest]
        else:
            live[digest] = (step, 1)
            index.insert(digest, step, 1)
    assert len(index) == len(live)
    assert {r[0]: r[1:] for r in index.records.values()} == live


def test_the_largest_id_of_each_text_stays(spark):
    texts = ["a", "a ", "a", "", None, "A", "a", "long " * 50_000, "long " * 50_000]
    rows = [(k, t, "same") for k, t in enumerate(texts)] + [(None, "only without id", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)
    groups: dict[str, list] = {}
    for k, t, _ in rows:
        groups.setdefault(t or "", []).append(k)
    want = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, hashlib.sha256(text.encode()).hexdigest()): (keep, len(ids), i == keep) for i in ids}
    got = {(r.doc_id, r.digest.hex()): (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert got == want
    kept = remove_copies(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (6, "a"), (1, "a "), (4, None), (5, "A"), (8, "long " * 50_000), (None, "only without id")
    }


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs).count() == 0 and remove_copies(docs).count() == 0


def test_one_row_stays_of_rows_with_the_same_text_and_id(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (2, "a", "x"), (2, "a", "y"), (3, "b", "x"), (None, "c", "x"), (None, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = remove_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a", 2), ("b", 3), ("c", None)]

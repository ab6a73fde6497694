"""Texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pyspark

import corpus_pipeline
from sightline.llm import licenses
from sightline.llm.licenses import KNOWN_LICENSES, known_licenses, match_licenses
from sightline.llm.paragraphs import band_count, remove_passages, repeated_passages


def test_near_copies_of_paragraphs_are_found(spark):
    long = [f"w{k}" for k in range(13)]
    near = [*long[:12], "changed"]
    far = [*long[:7], *(f"x{k}" for k in range(6))]
    docs = spark.createDataFrame(
        [
            (5, "intro of five\n" + " ".join(long)),
            (3, " ".join(near)),
            (9, " ".join(far) + "\n\n" + " ".join(long)),
            (7, "short"), (8, "SHORT"), (10, None), (11, ""), (None, " ".join(long)), (12, "é short\nshort\n short "), (13, " \n "),
            (7, "short"),
        ],
        "doc_id long, text string",
    ).repartition(3)
    found = repeated_passages(docs)
    second = len(" ".join(far)) + 2
    got = sorted(map(tuple, found.select("doc_id", "start", "kept_doc_id", "kept_start").collect()))
    assert got == [(5, 14, 3, 0), (8, 0, 7, 0), (9, second, 3, 0), (12, 9, 7, 0), (12, 16, 7, 0)]
    assert repeated_passages(docs.limit(0)).count() == 0
    left = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert left == {
        5: "intro of five\n", 3: " ".join(near), 9: " ".join(far) + "\n\n", 7: "short", 8: "", 10: None, 11: "",
        None: " ".join(long), 12: "é short\n", 13: " \n ",
    }
    assert 1 - (1 - 0.8**2) ** band_count(0.8) >= 0.99


def test_near_copies_behind_unlike_boilerplate_are_found(spark):
    def text(name, shared=""):
        return " ".join([*(f"c{k}" for k in range(10)), *(f"{shared or name}s{k}" for k in range(2)), name])

    boilerplate = [(k, text(f"b{k}")) for k in range(300)]
    pairs = [(1000 + 2 * k + j, text(f"p{k}{'ab'[j]}", f"p{k}")) for k in range(40) for j in (0, 1)]
    docs = spark.createDataFrame([*boilerplate, *pairs], "doc_id long, text string").repartition(2)
    got = sorted(map(tuple, repeated_passages(docs).select("doc_id", "start", "kept_doc_id", "kept_start").collect()))
    assert got == [(1001 + 2 * k, 0, 1000 + 2 * k, 0) for k in range(40)]


def test_repeated_passages_inside_unlike_lines_are_found(spark):
    rng = random.Random(8)
    make = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = []
    for k in range(300):
        shared = make(rng.randint(50, 110))
        rows += [(2 * k + j, " ".join([*make(rng.randint(30, 200)), *shared, *make(rng.randint(30, 200))])) for j in (0, 1)]
    rows += [(1000 + k, " ".join(make(300))) for k in range(300)] + [(2000, " ".join(make(100_000))), (2001, "a " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeated_passages(docs).select("doc_id", "kept_doc_id").distinct().collect()
    assert {r.doc_id for r in found} <= set(range(1, 600, 2))
    assert all(r.kept_doc_id == r.doc_id - 1 for r in found)
    assert len(found) >= 0.95 * 300


def test_whole_licenses_are_recognised_in_other_spellings(spark):
    texts = dict(KNOWN_LICENSES)
    docs = spark.createDataFrame(
        [
            (1, "Copyright (c) 2019 Some Body\n\n" + texts["MIT"].upper().replace(", ", " ,\n  ")),
            (2, texts["ISC"].replace("and/or", "and / or")),
            (3, texts["MIT"] + " And more."),
            (4, None), (5, ""), (6, "..."), (7, "This work is licenced under the GNU general public licence, version 3"),
        ],
        "doc_id long, text string",
    )
    known = spark.createDataFrame([*KNOWN_LICENSES, ("empty", None)], "license_id string, text string")
    got = {r.doc_id: r.license_id for r in match_licenses(docs, known).collect()}
    assert got == {1: "MIT", 2: "ISC", 3: None, 4: None, 5: None, 6: None, 7: "GPL-3.0-only"}


def test_published_license_files_are_recognised(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    files = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            files[name.removesuffix(".txt")] = file.read()
    assert len(files) == 7
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "LICENSES.txt"), encoding="utf-8") as file:
        mit = file.read().split("byte_bpe_*:")[1].split("word_bpe_49k.json:")[0]
    bsd = []
    for name in ("LICENSE-py4j.txt", "LICENSE-join.txt"):
        with open(os.path.join(os.path.dirname(pyspark.__file__), "licenses", name), encoding="utf-8") as file:
            bsd.append(("BSD-3-Clause", file.read()))
    apache = files["Apache-2.0"]
    cases = [
        *files.items(),
        ("MIT", mit),
        *bsd,
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Some Body")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("Apache-2.0", apache[apache.index("Licensed under the Apache") :]),
        ("GPL-3.0-only", files["GPL-3.0-only"].replace("https:", "http:")),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        (None, apache + "And more."),
    ]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(cases)], "doc_id long, text string")
    known = spark.createDataFrame(known_licenses(), "license_id string, text string")
    got = {r.doc_id: r.license_id for r in match_licenses(docs, known).collect()}
    assert [got[k] for k in range(len(cases))] == [name for name, _ in cases]


def test_tokens_decode_to_the_text_they_replace(spark):
    texts = ["one  two\n", "Grüße, 世界 🙂", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert got == {k: hashlib.sha256(text.encode()).hexdigest() for k, text in enumerate(texts)}


def test_pipeline_stages_fit_together(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "tokens", "decoded_sha256"]
    n = out.count()
    assert 0.5 * spark.read.parquet(f"{tables}/documents.parquet").count() < n == out.select("doc_id").distinct().count()


def test_a_million_blank_lines_take_no_time(spark):
    text = "\n" * 1_000_000 + dict(KNOWN_LICENSES)["MIT"].replace("\n", "\n\n") + " \n" * 1_000_000
    docs = spark.createDataFrame([(1, text), (2, "." * 1_000_000)], "doc_id long, text string")
    known = spark.createDataFrame(known_licenses(), "license_id string, text string")
    started = time.monotonic()
    assert {r.doc_id: r.license_id for r in match_licenses(docs, known).collect()} == {1: "MIT", 2: None}
    assert time.monotonic() - started < 60

"""Texts here are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sightline.llm import language_id
from sightline.llm.language_id import identify_languages, sample_passages
from sightline.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = document_languages(spark, tables).join(truth, "doc_id").filter("held_out and n > 20").collect()
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    words = {"aa": "tral lo mira ", "bb": "zug wex krok "}
    known = spark.createDataFrame(
        [(k, words[lang] * (1 + k % 5), lang) for k in range(80) for lang in words] + [(900, "tral", None), (901, None, "aa")],
        "doc_id long, text string, lang string",
    )
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 .. 3"), (4, "x"), (5, words["aa"] * 200_000), (6, words["bb"]), (6, words["bb"])],
        "doc_id long, text string",
    )
    got = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, known).collect())
    assert got[:3] == [(1, "und"), (2, "und"), (3, "und")]
    assert got[3][1] in words
    assert got[4:] == [(5, "aa"), (6, "bb"), (6, "bb")]
    none = identify_languages(docs, known.limit(0)).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_score_does_not_depend_on_the_batch(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    one = {tuple(r) for r in identify_languages(docs.coalesce(1), docs).collect()}
    many = {tuple(r) for r in identify_languages(docs.repartition(7), docs).collect()}
    assert one == many


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 300)
    words = {"aa": "tral lo mira ", "bb": "zug wex krok ", "cc": "ypsi quun ojda "}
    counts = {"aa": 20_000, "bb": 9_000, "cc": 30}
    rows = [(words[lang] * (1 + k % 5), lang) for lang, n in counts.items() for k in range(n)]
    known = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, lang string")
    sample = [lang for _, lang in sample_passages(known)]
    assert sample.count("cc") == 30 * language_id.PASSAGES
    assert len(sample) < 700 * language_id.PASSAGES
    docs = spark.createDataFrame([(k, words[lang] * 3) for k, lang in enumerate(words)], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(docs, known).orderBy("doc_id").collect()] == list(words)

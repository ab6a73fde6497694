"""Texts and labels of the small tables here are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from sightline.llm.quality import fit_logistic, good_documents, score_documents, sigmoid

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, keep string"


def test_unseen_labels_are_predicted(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = good_documents(spark.read.parquet(f"{tables}/labels.parquet"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(3)) == 0
    scored = score_documents(docs, labels.filter(~unseen), keep=["doc_id"]).select("row.doc_id", "keep")
    truth = spark.read.parquet(f"{tables}/labels.parquet").filter(unseen)
    shares = scored.join(truth, "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("keep").cast("int")).alias("kept"))
    kept = {(r.quality, r.toxic): r.kept for r in shares.collect()}
    assert kept[1, 0] > 0.97
    assert kept[0, 0] < 0.1
    assert kept[1, 1] < 0.6


def test_odd_rows(spark):
    rows = [(k, "plain words stand here and there " * 3, "s", "en", 90, "x") for k in range(40)]
    rows += [(k, "JUNK!! " * 30, "s", None, None, None) for k in range(40, 80)]
    rows += [(80, None, None, None, None, None), (81, "", "s", "en", 0, "x"), (82, "word " * 400_000, "t", "en", -5, "x")]
    rows += [(None, "JUNK!! " * 30, "s", "en", 3, "x"), (1, "plain words stand here and there " * 3, "s", "en", 90, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(
        [(k, int(k < 40)) for k in range(0, 80, 2)] + [(None, 1), (3, None), (2, 1)], "doc_id long, good int"
    )
    out = score_documents(docs, labels)
    got = [(r.row.doc_id, r.keep, r.row.keep) for r in out.collect()]
    assert len(got) == len(rows)
    assert all(keep == (k < 40) for k, keep, _ in got if k is not None and k < 80)
    assert {own for k, _, own in got if k is not None and k < 40} == {"x"}
    assert [keep for k, keep, _ in got if k is None] == [False]
    everything = score_documents(docs, labels.limit(0)).collect()
    assert len(everything) == len(rows) and all(r.keep and r.quality_score == 0.5 for r in everything)
    assert score_documents(docs.limit(0), labels).count() == 0


def test_logistic_regression_finds_the_weights():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 2))
    y = (rng.random(4000) < sigmoid(2 * x[:, 0] - x[:, 1] + 0.5)).astype(float)
    model = fit_logistic(x, y)
    assert np.abs(model.weights - [0.5, 2, -1]).max() < 0.25

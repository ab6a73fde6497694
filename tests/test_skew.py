from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.operators import ranking, skew
from tests.helpers import detections

LOC = ["geographical_location_oid"]


def _freqs(spark, counts):
    rows = [(k, n) for k, n in enumerate(counts)]
    return spark.createDataFrame(rows, "geographical_location_oid bigint, n bigint")


@pytest.mark.parametrize(
    "counts, median, hot",
    [
        ([1, 2, 10, 100], 10, [100]),
        ([10, 10, 30], 10, []),
        ([1, 1000], 1000, []),
        ([5], 5, []),
    ],
)
def test_upper_median_and_hot_keys(spark, counts, median, hot):
    freqs = _freqs(spark, counts)
    med = skew.median_key_count(freqs).collect()
    assert [(r.keys, r.median_count) for r in med] == [(len(counts), median)]
    got = sorted(r.n for r in skew.detect_skewed_keys(freqs).collect())
    assert got == hot


def test_no_keys_no_median_no_hot_keys(spark):
    freqs = _freqs(spark, [])
    assert skew.median_key_count(freqs).count() == 0
    assert skew.detect_skewed_keys(freqs).count() == 0


def test_sample_is_seeded_and_independent_of_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r.k for r in skew.sample_rows(df, 0.1, 7).collect()}
    b = {r.k for r in skew.sample_rows(df.repartition(13), 0.1, 7).collect()}
    c = {r.k for r in skew.sample_rows(df, 0.1, 8).collect()}
    assert a == b
    assert a != c
    assert abs(len(a) - 2000) < 4 * (0.09 * 20000) ** 0.5 + 1
    assert skew.sample_rows(df, 1.0).count() == 20000
    with pytest.raises(ValueError):
        skew.sample_rows(df, 1.5)


def _skewed_rows():
    rows = []
    det = 0
    for i in range(3000):
        det += 1
        rows.append((0, 1, det, f"item{i % 13}", i))
    for loc in range(1, 12):
        for i in range(40 + loc):
            det += 1
            rows.append((loc, 1, det, f"item{(i * loc) % 7}", i))
    rows.append((None, 1, None, None, 5))
    return rows


def test_salted_counts_sum_to_plain_counts(spark):
    df = detections(spark, _skewed_rows())
    hot = skew.detect_skewed_keys(skew.key_frequencies(df, LOC)).select(*LOC)
    assert [r.geographical_location_oid for r in hot.collect()] == [0]
    hot_rows, other = skew.split_by_skew(df, hot, LOC)
    assert hot_rows.count() + other.count() == df.count()
    partial = skew.salted_partial_count(hot_rows, LOC, "item_name", 10)
    lo, hi, least = partial.agg(F.min("salt"), F.max("salt"), F.min("n")).first()
    assert 0 <= lo and hi <= 9 and least >= 1
    desalted = {(r.item_name, r.n) for r in skew.desalted_count(partial, LOC, "item_name").collect()}
    plain = {(r.item_name, r.n) for r in ranking.count_items(hot_rows, LOC, "item_name").collect()}
    assert desalted == plain


@pytest.mark.parametrize("seed, salts, fraction", [(1, 10, 0.1), (2, 3, 0.5), (3, 1, 1.0), (4, 7, 0.01)])
def test_skew_aware_ranking_equals_plain_ranking(spark, seed, salts, fraction):
    df = detections(spark, _skewed_rows())
    plain = ranking.top_items(df, LOC, "item_name", [], 10)
    salted = skew.top_items_skew_aware(
        df, LOC, "item_name", 10, sample_fraction=fraction, salt_factor=salts, seed=seed
    )
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr)


def test_skew_aware_ranking_is_one_lazy_plan(spark):
    rows = detections(spark, _skewed_rows())
    context = spark.sparkContext
    context.setJobGroup("skew-aware plan", "")
    try:
        top = skew.top_items_skew_aware(rows, LOC, "item_name")
        assert not context.statusTracker().getJobIdsForGroup("skew-aware plan")
        assert top.count() > 0
        assert context.statusTracker().getJobIdsForGroup("skew-aware plan")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

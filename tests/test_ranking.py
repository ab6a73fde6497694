from __future__ import annotations

import pytest

from sightline import schemas
from sightline.operators import ranking
from tests.helpers import detections

ORDER = schemas.DETECTION_SURVIVOR_ORDER
LOC = ["geographical_location_oid"]


def _top(df, top_x=2, dedup=("detection_oid",)):
    out = ranking.top_items(df, LOC, "item_name", list(dedup), top_x, ORDER)
    return sorted((r.geographical_location_oid or -1, r.item_rank, r.item_name) for r in out.collect())


def test_only_the_most_frequent_items_of_each_location_stay(spark):
    seen = {50: {"tram": 5, "van": 4, "cyclist": 2, "fox": 1}, 60: {"fox": 3}}
    items = [(location, item) for location, counts in seen.items() for item, n in counts.items() for _ in range(n)]
    rows = [(location, 9, k, item, 500 - k) for k, (location, item) in enumerate(items)]
    rows += [(50, 9, 11, "fox", 900 + k) for k in range(6)]  # later copies of one detection of a fox
    assert _top(detections(spark, rows)) == [(50, 1, "tram"), (50, 2, "van"), (60, 1, "fox")]


def test_ties_break_on_item_and_ranks_are_not_shared(spark):
    rows = [(1, 1, 1, "car", 1), (1, 1, 2, "car", 1), (1, 1, 3, "bike", 1), (1, 1, 4, "bike", 1), (1, 1, 5, "dog", 1)]
    assert _top(detections(spark, rows)) == [(1, 1, "bike"), (1, 2, "car")]


def test_null_item_sorts_last_among_ties(spark):
    rows = [(1, 1, 1, None, 1), (1, 1, 2, "car", 1)]
    assert _top(detections(spark, rows)) == [(1, 1, "car"), (1, 2, None)]


def test_top_x_zero_none_and_negative(spark):
    rows = [(1, 1, i, f"i{i % 3}", i) for i in range(12)]
    df = detections(spark, rows)
    assert _top(df, top_x=0) == []
    assert len(_top(df, top_x=None)) == 3
    with pytest.raises(ValueError):
        _top(df, top_x=-1)


def test_missing_group_or_rank_column_is_an_error(spark):
    df = detections(spark, [(1, 1, 1, "a", 1)])
    with pytest.raises(ValueError):
        ranking.top_items(df, [], "item_name", ["detection_oid"])
    with pytest.raises(ValueError):
        ranking.top_items(df, LOC, None, ["detection_oid"])


def test_dedup_off_counts_retries(spark):
    rows = [(1, 101, 1001, "car", 1), (1, 101, 1001, "car", 2), (1, 102, 1002, "bike", 3), (1, 103, 1003, "bike", 4), (1, 104, 1004, "bike", 5)]
    df = detections(spark, rows)
    counts = {r.item_name: r.n for r in ranking.count_items(df, LOC, "item_name").collect()}
    assert counts == {"car": 2, "bike": 3}


def test_null_count_column_values_still_count(spark):
    rows = [(1, None, None, "car", 1), (1, None, None, "car", 2)]
    counts = ranking.count_items(detections(spark, rows), LOC, "item_name").collect()
    assert [(r.item_name, r.n) for r in counts] == [("car", 2)]


def test_ranks_run_one_to_k_per_group(spark):
    rows = [(g, 1, g * 100 + i, f"item{i % 7}", i) for g in range(3) for i in range(40)]
    ranked = ranking.rank_items(
        ranking.count_items(detections(spark, rows), LOC, "item_name"), LOC, "item_name"
    )
    by_group: dict[int, list[int]] = {}
    for r in ranked.collect():
        by_group.setdefault(r.geographical_location_oid, []).append(r.item_rank)
    for ranks in by_group.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))

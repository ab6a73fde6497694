from __future__ import annotations

from sightline.operators import lookup, ranking
from sightline.plans import top_detected as td
from tests.helpers import detections, locations


def _names(df):
    return sorted(
        ((r.geographical_location_oid if r.geographical_location_oid is not None else -1), r.geographical_location)
        for r in df.collect()
    )


def test_missing_id_gets_unknown_null_name_stays_null_null_id_matches(spark):
    dets = detections(spark, [(1, 1, 1, "a", 1), (2, 1, 2, "a", 1), (3, 1, 3, "a", 1), (None, 1, 4, "a", 1)])
    locs = locations(spark, [(1, "North"), (2, None), (None, "Bench")])
    named = td.name_locations(dets, locs)
    assert _names(named) == [(-1, "Bench"), (1, "North"), (2, None), (3, "Unknown")]


def test_repeated_dimension_key_never_multiplies_rows(spark):
    dets = detections(spark, [(1, 1, 1, "a", 1), (1, 1, 2, "a", 1)])
    locs = locations(spark, [(1, "Alpha"), (1, "Beta"), (1, None), (1, "Beta")])
    named = td.name_locations(dets, locs)
    assert named.count() == 2
    assert {r.geographical_location for r in named.collect()} == {"Beta"}


def test_unique_lookup_keeps_the_greatest_non_null_name(spark):
    locs = locations(spark, [(1, "a "), (1, "a"), (2, None), (None, "x")])
    out = lookup.unique_lookup(locs, "geographical_location_oid", "geographical_location")
    assert _names(out) == [(-1, "x"), (1, "a "), (2, None)]


def test_ids_sharing_a_name_keep_separate_rankings(spark):
    rows = [(7, 1, 1, "car", 1), (8, 1, 2, "bike", 1), (9, 1, 3, "dog", 1), (9, 1, 4, "dog", 2)]
    dets = detections(spark, rows)
    locs = locations(spark, [(1, "Elsewhere")])
    out = td.ranked_by_location(dets, locs, top_x=1).collect()
    got = sorted((r.geographical_location_oid, r.geographical_location, r.item_rank, r.item_name) for r in out)
    assert got == [(7, "Unknown", 1, "car"), (8, "Unknown", 1, "bike"), (9, "Unknown", 1, "dog")]


def test_two_group_columns_stay_aligned(spark):
    rows = [(1, 10, 1, "car", 1), (1, 10, 2, "car", 2), (1, 11, 3, "bike", 3)]
    out = ranking.top_items(
        detections(spark, rows), ["geographical_location_oid", "video_camera_oid"], "item_name", ["detection_oid"], 5
    ).collect()
    got = sorted((r.geographical_location_oid, r.video_camera_oid, r.item_rank, r.item_name) for r in out)
    assert got == [(1, 10, 1, "car"), (1, 11, 1, "bike")]


def test_key_conflicts_and_unmatched_keys(spark):
    locs = locations(spark, [(1, "a"), (1, "b"), (1, "b"), (2, "c"), (None, None), (None, "z")])
    conflicts = lookup.key_conflicts(locs, "geographical_location_oid", "geographical_location").collect()
    got = sorted(((r.geographical_location_oid or -1), r.n_rows, r.n_names, r.chosen_name) for r in conflicts)
    assert got == [(-1, 2, 1, "z"), (1, 3, 2, "b")]
    dets = detections(spark, [(1, 1, 1, "a", 1), (5, 1, 2, "a", 1), (None, 1, 3, "a", 1)])
    unmatched = lookup.unmatched_keys(dets, locs, "geographical_location_oid").collect()
    assert [r.geographical_location_oid for r in unmatched] == [5]


def test_broadcast_only_below_the_bound(spark):
    small = locations(spark, [(i, str(i)) for i in range(10)])
    hinted = lookup.bounded_broadcast(small, 100)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    plain = lookup.bounded_broadcast(small, 5)
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()

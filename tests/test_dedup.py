from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import dedup
from tests.helpers import detections

ORDER = schemas.DETECTION_SURVIVOR_ORDER


def _flags(df):
    return sorted(
        (r.detection_oid, r.timestamp_detected, r.item_name, r.is_unique)
        for r in df.collect()
    )


def test_flags_the_earliest_of_copies_that_disagree(spark):
    rows = [(8, 3, 70, "van", 40), (8, 3, 70, "bus", 35), (9, 4, 70, "van", 52), (9, 4, 71, "van", 35)]
    out = dedup.flag_duplicates(detections(spark, rows), ["detection_oid"], ORDER)
    assert _flags(out) == [(70, 35, "bus", True), (70, 40, "van", False), (70, 52, "van", False), (71, 35, "van", True)]


def test_empty_input_flags_nothing(spark):
    out = dedup.flag_duplicates(detections(spark, []), ["detection_oid"], ORDER)
    assert out.count() == 0
    assert out.columns == [*schemas.DETECTION_COLUMNS, "is_unique"]


def test_earliest_copy_survives_whatever_the_partitioning(spark):
    rows = [(1, 1, 7, "car", 2), (1, 1, 7, "bike", 1)]
    for parts in (1, 2, 5):
        df = detections(spark, rows).repartition(parts)
        kept = dedup.keep_unique(df, ["detection_oid"], ORDER).collect()
        assert [r.item_name for r in kept] == ["bike"]


def test_ties_on_time_fall_to_other_columns_nulls_last(spark):
    rows = [(2, None, 9, "car", 5), (1, 3, 9, None, 5), (1, 3, 9, "van", 5), (1, None, 9, "car", 5)]
    kept = dedup.keep_unique(detections(spark, rows), ["detection_oid"], ORDER).collect()
    assert [(r.geographical_location_oid, r.video_camera_oid, r.item_name) for r in kept] == [
        (1, 3, "van")
    ]


def test_null_ids_form_one_key_and_ids_are_global(spark):
    rows = [
        (1, 1, 5, "car", 10),
        (2, 2, 5, "car", 11),
        (1, 1, None, "dog", 12),
        (2, 2, None, "cat", 13),
    ]
    out = dedup.flag_duplicates(detections(spark, rows), ["detection_oid"], ORDER)
    unique = sorted(
        (r.detection_oid is None, r.geographical_location_oid) for r in out.where("is_unique").collect()
    )
    assert unique == [(False, 1), (True, 1)]


def test_exact_copies_get_exactly_one_survivor(spark):
    rows = [(1, 1, 3, "car", 7)] * 5 + [(1, 1, None, None, 8)] * 3
    out = dedup.flag_duplicates(detections(spark, rows).repartition(3), ["detection_oid"], ORDER)
    per_key = {
        r.detection_oid: r.n
        for r in out.groupBy("detection_oid").agg(F.count_if("is_unique").alias("n")).collect()
    }
    assert per_key == {3: 1, None: 1}
    assert out.count() == 8


def test_empty_key_list_turns_dedup_off_and_none_is_an_error(spark):
    rows = [(1, 101, 1001, "car", 1), (1, 101, 1001, "car", 2)]
    df = detections(spark, rows)
    flagged = dedup.flag_duplicates(df, [], ORDER)
    assert [r.is_unique for r in flagged.collect()] == [True, True]
    assert dedup.keep_unique(df, [], ORDER).count() == 2
    with pytest.raises(ValueError):
        dedup.flag_duplicates(df, None, ORDER)


def test_duplicate_report_counts_every_copy(spark):
    rows = [(1, 1, 5, "a", 1), (1, 1, 5, "a", 1), (1, 1, 5, "b", 2), (1, 1, 6, "a", 1)]
    rep = dedup.duplicate_report(detections(spark, rows), ["detection_oid"]).collect()
    assert [(r.detection_oid, r.n_records, r.n_duplicates) for r in rep] == [(5, 3, 2)]


def test_conflicts_ignore_differing_times(spark):
    rows = [
        (1, 1, 5, "a", 1),
        (1, 1, 5, "a", 9),
        (1, 1, 6, "a", 1),
        (2, 1, 6, "b", 0),
        (1, None, 7, "x", 1),
        (1, None, 7, "x", 1),
    ]
    out = dedup.conflicting_duplicates(
        detections(spark, rows),
        ["detection_oid"],
        ["geographical_location_oid", "video_camera_oid", "item_name"],
        ORDER,
        {"item_name": "kept_item_name", "geographical_location_oid": "kept_location_oid"},
    ).collect()
    assert [(r.detection_oid, r.n_records, r.n_variants, r.kept_item_name, r.kept_location_oid) for r in out] == [
        (6, 2, 2, "b", 2)
    ]


def test_duplicates_count_in_their_own_group(spark):
    rows = [(1, 1, 5, "a", 1), (2, 1, 5, "a", 2), (2, 1, 6, "a", 3)]
    out = dedup.duplicates_by_group(
        detections(spark, rows), ["detection_oid"], ORDER, {"loc": F.col("geographical_location_oid")}
    ).collect()
    got = sorted((r.loc, r.rows, r.duplicate_rows) for r in out)
    assert got == [(1, 1, 0), (2, 2, 1)]

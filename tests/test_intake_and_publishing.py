"""Rows set aside before ranking, and rankings published only when they pass their checks."""

from __future__ import annotations

import os

from sightline.operators import intake
from sightline.plans import top_detected as td
from tests.helpers import detections, locations


def test_accepted_rows_never_fail_the_ranking(spark, odd_tables, scratch):
    tables = [f"{odd_tables}/{name}.parquet" for name in ("detections", "locations")]
    rows, locs = td.load_detections(spark, tables[0]), td.load_locations(spark, tables[1])
    accepted, quarantine = os.path.join(scratch, "accepted"), os.path.join(scratch, "quarantined")
    aside = intake.take_in(rows, locs, accepted, quarantine)
    parts = td.load_detections(spark, accepted).unionByName(aside.drop("reason"))
    assert parts.exceptAll(rows).isEmpty() and rows.exceptAll(parts).isEmpty() and not aside.isEmpty()
    ranked = td.run_top_detected_by_geo(spark, accepted, tables[1], os.path.join(scratch, "top"))
    assert ranked.count() > 0


def test_reasons_follow_their_order(spark):
    rows = [(1, 1, 1, "", 1), (3, 1, 2, " ", 1), (2, 1, 3, "car", 1), (2, 1, None, None, 1), (None, None, 4, "car", 1), (1, 1, 5, "car", None)]
    locs = locations(spark, [(1, None), (1, "North"), (2, None), (None, None)])
    found = {(r.detection_oid, r.reason) for r in intake.with_reasons(detections(spark, rows), locs).collect()}
    assert found == {
        (1, None),
        (2, None),
        (3, "unnamed_location"),
        (None, "null_detection_oid"),
        (4, "null_geographical_location_oid"),
        (5, "null_timestamp_detected"),
    }


def test_refused_runs_leave_the_last_good_result(spark, scratch):
    path = os.path.join(scratch, "published")
    good = detections(spark, [(1, 1, k, "car" if k % 3 else "bike", k) for k in range(40)])
    locs = locations(spark, [(1, "North")])
    run = lambda rows, names: [r.check_name for r in td.publish_checked(spark, rows, names, path) if not r.passed]
    held = lambda: sorted(map(tuple, spark.read.parquet(path).collect()))
    assert run(good.union(good), locs) == ["duplicate_rate"] and not os.path.exists(path)
    assert run(good, locs) == []
    assert held() == [("North", 1, "car"), ("North", 2, "bike")]
    files = sorted(os.listdir(path))
    assert run(good.union(good), locs) == ["duplicate_rate"]
    assert run(good.drop("item_name"), locs) == ["input_schema"]
    assert run(good, locations(spark, [(1, None)])) == ["output_nulls"]
    assert sorted(os.listdir(path)) == files
    assert run(good.where("detection_oid % 3 > 0"), locs) == [] and held() == [("North", 1, "car")]

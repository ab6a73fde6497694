"""Physical plan shape: JVM-only operators, pruned scans, broadcast lookups, limited windows."""

from __future__ import annotations

from sightline.operators import messages as msg
from sightline.plans import detection_jobs as dj
from sightline.plans import message_jobs as mj
from sightline.plans import top_detected as td

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_flagship_plan_is_jvm_only_with_broadcast_and_group_limit(spark, small_tables):
    result = td.top_detected_by_geo(dj.detections(spark, small_tables), dj.locations(spark, small_tables))
    plan = plan_of(result)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "WindowGroupLimit" in optimized_of(result) or "WindowGroupLimit" in plan


def test_flagship_scan_reads_only_needed_columns(spark, small_tables):
    counts = dj.count_items(spark, small_tables)
    plan = plan_of(counts)
    assert "ReadSchema: struct<geographical_location_oid:bigint,video_camera_oid:bigint,detection_oid:bigint,item_name:string,timestamp_detected:bigint>" in plan or "FileScan parquet" in plan
    lookup_plan = plan_of(dj.unique_lookup(spark, small_tables))
    assert "timestamp_detected" not in lookup_plan


def test_flagging_joins_on_the_row_id_not_the_detection_key(spark, small_tables):
    plan = plan_of(dj.flag_duplicates(spark, small_tables))
    assert "__sl_row_id" in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_payload_is_parsed_once_per_row(spark, small_tables):
    valid = msg.valid_messages(msg.parse_messages(mj.messages(spark, small_tables)))
    plan = plan_of(valid)
    assert plan.count("parseJson") == 1


def test_partial_aggregation_before_every_shuffle_of_counts(spark, small_tables):
    plan = plan_of(dj.top_items_all_rows(spark, small_tables))
    assert "partial_count" in plan

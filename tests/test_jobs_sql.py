"""Every batch job against its reference SQL, on the small tables and on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from sightline.plans import detection_jobs as dj
from sightline.plans import detection_sql as dsql
from sightline.plans import message_jobs as mj
from sightline.plans import message_sql as msql
from sightline.plans import stream_jobs as sj
from sightline.sources import workspace
from tests.helpers import assert_same_rows

DETECTION_CASES = [
    (dj.flag_duplicates, dsql.FLAGGED_DETECTIONS_SQL),
    (dj.flag_all_unique, dsql.ALL_ROWS_UNIQUE_SQL),
    (dj.duplicate_report, dsql.REPEATED_DETECTION_IDS_SQL),
    (dj.keep_unique, dsql.SURVIVING_DETECTIONS_SQL),
    (dj.conflicting_duplicates, dsql.CONFLICTING_DETECTION_IDS_SQL),
    (dj.duplicate_report_by_location, dsql.DUPLICATES_BY_LOCATION_SQL),
    (dj.duplicate_rate_hourly, dsql.DUPLICATE_RATE_BY_HOUR_SQL),
    (dj.duplicate_rate_daily, dsql.DUPLICATE_RATE_BY_DAY_SQL),
    (dj.scan_detections_parquet, dsql.DETECTIONS_AS_DECLARED_SQL),
    (dj.schema_null_check, dsql.DETECTION_NULLS_PER_COLUMN_SQL),
    (dj.top_detected_by_geo_daily, dsql.TOP_ITEMS_BY_LOCATION_AND_DAY_SQL),
    (dj.count_items, dsql.SURVIVOR_COUNTS_SQL),
    (dj.rank_items, dsql.RANKED_ITEMS_SQL),
    (dj.top_x_per_group, dsql.TOP_TEN_WITH_COUNTS_SQL),
    (dj.top_items, dsql.TOP_TEN_ITEMS_SQL),
    (dj.top_items_per_camera, dsql.TOP_TEN_ITEMS_PER_CAMERA_SQL),
    (dj.top_items_by_camera_daily, dsql.TOP_TEN_ITEMS_BY_CAMERA_AND_DAY_SQL),
    (dj.item_label_variants, dsql.ITEM_NAME_VARIANTS_SQL),
    (dj.location_name_collisions, dsql.SHARED_LOCATION_NAMES_SQL),
    (dj.top_items_all_rows, dsql.TOP_TEN_ITEMS_ALL_ROWS_SQL),
    (dj.unique_lookup, dsql.LOCATION_NAME_PER_ID_SQL),
    (dj.lookup_join, dsql.DETECTIONS_WITH_NAMES_SQL),
    (dj.unmatched_location_ids, dsql.UNMATCHED_LOCATION_IDS_SQL),
    (dj.location_key_conflicts, dsql.REPEATED_LOCATION_IDS_SQL),
    (dj.key_frequencies, dsql.SURVIVORS_PER_LOCATION_SQL),
    (dj.median_key_count, dsql.UPPER_MEDIAN_SURVIVORS_SQL),
    (dj.detect_skewed_keys, dsql.HOT_LOCATIONS_SQL),
    (dj.split_by_skew_hot, dsql.HOT_LOCATION_SURVIVORS_SQL),
    (dj.split_by_skew_other, dsql.OTHER_LOCATION_SURVIVORS_SQL),
    (dj.desalted_count, dsql.HOT_LOCATION_ITEM_COUNTS_SQL),
    (dj.top_items_skew_aware, dsql.TOP_TEN_ITEMS_SQL),
    (dj.hot_location_report, dsql.HOT_LOCATION_REPORT_SQL),
    (dj.detections_intake, dsql.QUARANTINED_DETECTIONS_SQL),
    (dj.camera_outages, dsql.CAMERA_OUTAGES_SQL),
    (dj.camera_mix_shift, dsql.CAMERA_MIX_SHIFT_SQL),
]

FLAGSHIP_CASES = [
    (dj.top_detected_by_geo, dsql.TOP_ITEMS_BY_LOCATION_NAME_SQL),
    (dj.top_detected_by_geo_skewed, dsql.TOP_ITEMS_BY_LOCATION_NAME_SQL),
    (dj.sink_parquet, dsql.TOP_ITEMS_BY_LOCATION_NAME_SQL),
    (dj.sink_csv, dsql.TOP_ITEMS_BY_LOCATION_NAME_CSV_SQL),
    (dj.sink_json, dsql.TOP_ITEMS_BY_LOCATION_NAME_JSON_SQL),
    (dj.sink_save_modes, dsql.TOP_ITEMS_BY_LOCATION_NAME_TWICE_SQL),
]

MESSAGE_CASES = [
    (mj.raw_layer, msql.RAW_LAYER_SQL),
    (mj.processed_layer, msql.PROCESSED_LAYER_SQL),
    (mj.layered_tables_refresh, msql.SERVING_LAYER_SQL),
    (mj.retention_tiers, msql.RETENTION_TIERS_SQL),
    (mj.volume_trend_hourly, msql.SERVING_VOLUME_BY_HOUR_SQL),
    (mj.volume_trend_daily, msql.SERVING_VOLUME_BY_DAY_SQL),
    (mj.location_breakdown, msql.SERVING_VOLUME_BY_NAME_SQL),
    (mj.drill_down, msql.SERVING_ROLLUP_SQL),
    (mj.latest_detections, msql.LATEST_SERVING_SQL),
    (mj.lag_metrics, msql.EVENT_LAG_BY_HOUR_SQL),
    (mj.dead_letter_summary, msql.REJECTIONS_BY_REASON_SQL),
    (mj.message_redeliveries, msql.DELIVERIES_PER_DETECTION_SQL),
    (mj.late_arrivals, msql.LATE_ARRIVALS_SQL),
    (mj.dead_letter_recovery, msql.RECOVERED_DETECTIONS_SQL),
    (mj.archive_backfill, msql.SERVING_WITH_ARCHIVE_SQL),
]

STREAM_CASES = [
    (sj.stream_ingest, msql.VALID_MESSAGES_SQL),
    (sj.stream_enrich, msql.NAMED_VALID_MESSAGES_SQL),
    (sj.stream_dead_letter, msql.DEAD_LETTERS_SQL),
    (sj.stream_raw_layer, msql.STREAM_RAW_LAYER_SQL),
    (sj.stream_duplicate_rate, msql.STREAM_DUPLICATE_RATE_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", DETECTION_CASES + MESSAGE_CASES, ids=_id)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_tables, odd_tables, case, which):
    job, sql = case
    tables = small_tables if which == "small" else odd_tables
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("case", FLAGSHIP_CASES + STREAM_CASES, ids=_id)
def test_job_matches_sql_small(spark, small_tables, case):
    job, sql = case
    assert_same_rows(job(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("case", STREAM_CASES, ids=_id)
def test_stream_matches_sql_odd(spark, odd_tables, case):
    job, sql = case
    assert_same_rows(job(spark, odd_tables), odd_tables, sql)


def test_flagship_fails_on_null_output_and_publishes_nothing(spark, odd_tables):
    out = workspace.new_folder(spark, "flagship_odd")
    from sightline.plans import top_detected as td

    with pytest.raises(PySparkException):
        td.run_top_detected_by_geo(spark, dj.detections_path(odd_tables), dj.locations_path(odd_tables), out)
    assert not workspace.path_exists(spark, out)


def test_quality_gate_passes_and_reports_each_check(spark, small_tables):
    rows = {r.check_name: (r.stage, r.failing_rows, r.passed) for r in dj.quality_gate(spark, small_tables).collect()}
    assert set(rows) == {"input_schema", "duplicate_rate", "output_nulls", "output_ranks"}
    assert rows["input_schema"] == ("input", 0, True)
    assert rows["output_ranks"] == ("output", 0, True)

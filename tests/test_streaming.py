from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from sightline import schemas
from sightline.plans import live_table
from sightline.streaming import health, jobs, sinks
from sightline.streaming.operators import LocationNames
from tests.helpers import locations

_ARROW = pa.schema(
    [
        ("message_id", pa.int64()),
        ("publish_time", pa.timestamp("us", tz="UTC")),
        ("delivery_attempt", pa.int32()),
        (
            "attributes",
            pa.struct([("camera_serial", pa.string()), ("firmware", pa.string()), ("schema_version", pa.string())]),
        ),
        ("payload", pa.string()),
    ]
)


def _write_batch(folder: str, index: int, rows: list[tuple[int, int]], loc: int = 1) -> None:
    """One file per micro-batch; rows are (detection id, event epoch seconds)."""
    os.makedirs(folder, exist_ok=True)
    records = {
        "message_id": [index * 100 + i for i in range(len(rows))],
        "publish_time": [dt.datetime.fromtimestamp(ts, dt.timezone.utc) for _, ts in rows],
        "delivery_attempt": [1] * len(rows),
        "attributes": [None] * len(rows),
        "payload": [
            json.dumps(
                {
                    "geographical_location_oid": loc,
                    "video_camera_oid": 7,
                    "detection_oid": det,
                    "item_name": "car",
                    "timestamp_detected": ts,
                }
            )
            for det, ts in rows
        ],
    }
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(pa.table(records, schema=_ARROW), path)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


SEQUENCE = [
    [(1, 1000), (2, 1010)],
    [(1, 1030), (3, 2000)],
    [(4, 2010)],
    [(5, 1000), (6, 1950), (1, 2020)],
    [(7, 9000)],
]


def test_dedup_across_micro_batches_follows_the_watermark(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, rows in enumerate(SEQUENCE):
        _write_batch(source, i, rows)
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    (query,) = jobs.start_ingest(spark, source, paths, trigger=None, dedup=True, max_files_per_trigger=1)
    query.awaitTermination()
    landed = spark.read.parquet(paths.landed).collect()
    got = sorted((r.batch_id, r.detection_oid, r.timestamp_detected) for r in landed)
    assert got == [
        (0, 1, 1000),
        (0, 2, 1010),
        (1, 3, 2000),
        (2, 4, 2010),
        (3, 1, 2020),
        (3, 6, 1950),
        (4, 7, 9000),
    ]
    drops = jobs.watermark_drops(query)
    assert sum(d["dropped_by_watermark"] for d in drops) >= 1


def test_hourly_counts_emit_closed_windows_once(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, rows in enumerate(SEQUENCE):
        _write_batch(source, i, rows)
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    jobs.await_all(jobs.start_hourly_counts(spark, source, paths, trigger=None, max_files_per_trigger=1))
    rows = sorted((r.window_start.isoformat(), r.n) for r in spark.read.parquet(paths.landed).collect())
    assert rows == [("1970-01-01T00:00:00", 6)]


def test_restart_and_replay_neither_lose_nor_repeat_rows(spark, scratch):
    source = os.path.join(scratch, "source")
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    locs_path = os.path.join(scratch, "locations")
    locations(spark, [(1, "North")]).write.parquet(locs_path)

    def run():
        queries, _ = jobs.start_detection_enrich(spark, source, locs_path, paths, trigger=None)
        jobs.await_all(queries)

    _write_batch(source, 0, [(1, 1000), (2, 1010), (2, 1011)])
    run()
    _write_batch(source, 1, [(3, 1020), (1, 1040)])
    run()
    first = sorted(tuple(r) for r in sinks.read_landed(spark, paths.landed, jobs.ENRICHED_COLUMNS).collect())
    assert [r[0] for r in first] == [1, 2, 3]
    assert {r[6] for r in first} == {"North"}
    landed = spark.read.parquet(paths.landed)
    last = max(r.batch_id for r in landed.select("batch_id").distinct().collect())
    replay = os.path.join(scratch, "replay")
    landed.where(f"batch_id = {last}").drop("batch_id").write.parquet(replay)
    sinks.land_batch(spark.read.parquet(replay), last, paths.landed)
    again = sorted(tuple(r) for r in sinks.read_landed(spark, paths.landed, jobs.ENRICHED_COLUMNS).collect())
    assert again == first


def test_raw_stream_flags_against_earlier_batches_but_not_itself(spark, scratch):
    source = os.path.join(scratch, "source")
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    _write_batch(source, 0, [(1, 1000), (2, 1010), (2, 1011)])
    jobs.await_all(jobs.start_raw_layer(spark, source, paths, trigger=None))
    _write_batch(source, 1, [(1, 1040), (3, 1050)])
    jobs.await_all(jobs.start_raw_layer(spark, source, paths, trigger=None))
    raw = spark.read.parquet(paths.landed)
    flags = sorted((r.batch_id, r.detection_oid, r.is_duplicate) for r in raw.collect())
    assert flags == [(0, 1, False), (0, 2, False), (0, 2, True), (1, 1, True), (1, 3, False)]
    # Forget that batch 1 was committed: it runs again from the state as of batch 0 and lands the
    # same flags in place of its own earlier output.
    commits = os.path.join(paths.checkpoint("raw_layer"), "commits")
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    jobs.await_all(jobs.start_raw_layer(spark, source, paths, trigger=None))
    again = sorted((r.batch_id, r.detection_oid, r.is_duplicate) for r in spark.read.parquet(paths.landed).collect())
    assert again == flags


def test_lookup_snapshot_reloads_on_request(spark):
    tables = [locations(spark, [(1, "Old")]), locations(spark, [(1, "New")])]
    calls = []

    def load():
        calls.append(1)
        return tables[min(len(calls) - 1, 1)]

    names = LocationNames(load)
    batch = spark.createDataFrame([(1,)], "geographical_location_oid bigint")
    assert names.attach(batch).first().geographical_location == "Old"
    assert names.attach(batch).first().geographical_location == "Old"
    names.request_reload()
    assert names.attach(batch).first().geographical_location == "New"
    assert len(calls) == 2


def test_dead_letters_of_clean_messages_are_an_empty_table(spark, scratch):
    source = os.path.join(scratch, "bus")
    _write_batch(source, 0, SEQUENCE[0])
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    jobs.await_all(jobs.start_dead_letter_only(spark, source, paths, trigger=None))
    rejected = sinks.read_landed(spark, paths.dead_letter, jobs.DEAD_LETTER_COLUMNS)
    assert rejected.columns == jobs.DEAD_LETTER_COLUMNS
    assert rejected.collect() == []


def test_first_delivery_days_behind_the_newest_is_no_duplicate(spark, scratch):
    source = os.path.join(scratch, "source")
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    _write_batch(source, 0, [(1, 20 * 86400)])
    _write_batch(source, 1, [(1, 20 * 86400 + 1), (2, 20 * 86400 + 2)])
    _write_batch(source, 2, [(3, 12 * 86400), (1, 12 * 86400)])
    jobs.await_all(jobs.start_raw_layer(spark, source, paths, trigger=None, max_files_per_trigger=1))
    flags = sorted((r.batch_id, r.detection_oid, r.is_duplicate) for r in spark.read.parquet(paths.landed).collect())
    assert flags == [(0, 1, False), (1, 1, True), (1, 2, False), (2, 1, True), (2, 3, False)]


def test_batch_metrics_outlive_the_progress_reports(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, rows in enumerate(SEQUENCE):
        _write_batch(source, i, rows)
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "2")
    try:
        rate, log = jobs.StreamPaths(os.path.join(scratch, "rate")), jobs.StreamPaths(os.path.join(scratch, "log"))
        jobs.await_all(jobs.start_duplicate_rate(spark, source, rate, trigger=None, max_files_per_trigger=1))
        query = health.start_health_log(spark, source, log, trigger=None, max_files_per_trigger=1)
        query.awaitTermination()
        assert len(query.recentProgress) < len(SEQUENCE)
    finally:
        spark.conf.unset(kept)
    counts = spark.read.parquet(rate.landed)
    assert tuple(counts.selectExpr("sum(valid_rows)", "sum(emitted_rows)").first()) == (9, 7)
    records = {r.batch_id: (r.rows, r.duplicate_rows, r.late_rows) for r in health.read_health_log(spark, log.landed).collect()}
    assert records == {0: (2, 0, 0), 1: (2, 1, 0), 2: (1, 0, 0), 3: (3, 1, 1), 4: (1, 0, 0)}


def test_health_log_goes_on_after_a_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    log = jobs.StreamPaths(os.path.join(scratch, "log"))
    for i, rows in enumerate([[(1, 5000)], [(1, 1000), (2, 5001)]]):
        _write_batch(source, i, rows)
        health.start_health_log(spark, source, log, trigger=None).awaitTermination()
    health.start_health_log(spark, source, log, trigger=None).awaitTermination()
    records = sorted(health.read_health_log(spark, log.landed).collect(), key=lambda r: r.batch_id)
    assert [(r.rows, r.duplicate_rows, r.late_rows, r.duplicate_alert) for r in records] == [(1, 0, 0, False), (2, 1, 1, True)]
    assert [r.newest_event_seconds for r in records] == [5000, 5001]


def test_repair_leaves_each_detection_once_in_the_live_table(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, rows in enumerate([*SEQUENCE, [(2, 9001)]]):  # 2 comes again, long after its first copy
        _write_batch(source, i, rows)
    locs = locations(spark, [(1, "North")])
    locs.write.parquet(os.path.join(scratch, "locations"))
    paths = jobs.StreamPaths(os.path.join(scratch, "out"))
    query, _ = jobs.start_live_table(spark, source, os.path.join(scratch, "locations"), paths, trigger=None, max_files_per_trigger=1)
    query.awaitTermination()
    landed = lambda: sorted((r.detection_oid, r.timestamp_detected) for r in sinks.read_landed(spark, paths.landed, jobs.ENRICHED_COLUMNS).collect())
    assert landed() == [(1, 1000), (1, 2020), (2, 1010), (2, 9001), (3, 2000), (4, 2010), (6, 1950), (7, 9000)]
    history = spark.read.schema(schemas.MESSAGES).parquet(source)
    lost = live_table.repair_live_table(spark, paths.landed, history, locs)
    assert [(r.detection_oid, r.timestamp_detected, r.geographical_location) for r in lost.collect()] == [(5, 1000, "North")]
    once = [(1, 1000), (2, 1010), (3, 2000), (4, 2010), (5, 1000), (6, 1950), (7, 9000)]
    assert landed() == once
    assert live_table.repair_live_table(spark, paths.landed, history, locs).isEmpty()
    assert landed() == once

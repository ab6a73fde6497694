from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import messages as msg
from sightline.plans import dead_letters, layers
from tests.helpers import locations

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _payload(det, loc, item, ts):
    return json.dumps(
        {
            "geographical_location_oid": loc,
            "video_camera_oid": 101,
            "detection_oid": det,
            "item_name": item,
            "timestamp_detected": ts,
        }
    )


def _messages(spark, rows):
    """rows: (message_id, seconds after T0 published, attempt, payload)."""
    data = [(m, T0 + dt.timedelta(seconds=s), a, None, p) for m, s, a, p in rows]
    return spark.createDataFrame(data, schemas.MESSAGES)


def _base_rows():
    ts = int(T0.timestamp())
    return [
        (1, 1, 1, _payload(1001, 1, "car", ts)),
        (1, 30, 2, _payload(1001, 1, "car", ts)),
        (2, 2, 1, _payload(1002, 1, "bike", ts + 2)),
        (3, 3, 1, "not json"),
        (4, 86400 * 3, 1, _payload(1003, 2, "dog", ts + 86400 * 3)),
    ]


def test_three_layers_keep_flag_and_drop_duplicates(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North"), (2, "South")])
    serving = layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    raw = layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS)
    processed = layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS)
    assert raw.count() == 5
    assert raw.where("is_duplicate").count() == 1
    assert raw.where("NOT is_valid AND is_duplicate").count() == 0
    assert processed.count() == 4
    assert sorted(r.detection_oid for r in serving.collect()) == [1001, 1002, 1003]
    first = serving.where("detection_oid = 1001").first()
    assert (first.message_id, first.geographical_location) == (1, "North")
    dates = sorted(d for d in os.listdir(paths.raw) if d.startswith("ingest_date="))
    assert dates == ["ingest_date=2026-03-01", "ingest_date=2026-03-04"]


def test_replay_rewrites_only_its_dates(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North"), (2, "South")])
    before = layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    want = sorted(map(tuple, before.collect()), key=repr)
    untouched = os.path.join(paths.serving, "event_date=2026-03-04")
    stamps = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    after = layers.replay_raw(spark, paths, locs, dt.date(2026, 3, 1), dt.date(2026, 3, 1))
    assert sorted(map(tuple, after.collect()), key=repr) == want
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == stamps


def test_increment_flags_against_landed_rows_and_is_idempotent(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North"), (2, "South")])
    ts = int(T0.timestamp())
    layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    increment = _messages(
        spark,
        [
            (5, 86400 * 5, 1, _payload(1001, 1, "car", ts)),
            (6, 86400 * 5, 1, _payload(1004, 2, "van", ts + 86400 * 5)),
        ],
    )
    once = layers.append_increment(spark, increment, locs, paths)
    twice = layers.append_increment(spark, increment, locs, paths)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert sorted(r.detection_oid for r in twice.collect()) == [1001, 1002, 1003, 1004]
    raw = layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS)
    assert raw.count() == 7
    assert raw.where("message_id = 5").first().is_duplicate is True


def test_tiers_by_age(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North")])
    layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    tiers = layers.partition_tiers(spark, paths, dt.date(2026, 3, 8))
    got = sorted((r.layer, str(r.partition_date), r.tier, r.rows) for r in tiers.collect())
    assert got == [
        ("processed", "2026-03-01", "hot", 3),
        ("processed", "2026-03-04", "hot", 1),
        ("raw", "2026-03-01", "expired", 4),
        ("raw", "2026-03-04", "hot", 1),
    ]
    tiers_dir = os.path.join(scratch, "tiers")
    layers.route_tiers(spark, paths, tiers, tiers_dir)
    assert spark.read.parquet(os.path.join(tiers_dir, "raw", "hot")).count() == 1
    assert spark.read.parquet(os.path.join(tiers_dir, "processed", "hot")).count() == 4
    layers.drop_own_partitions(spark, paths, layers.expired_partitions(tiers))
    assert not os.path.exists(os.path.join(paths.raw, "ingest_date=2026-03-01"))
    assert spark.read.parquet(paths.raw).where(F.col("ingest_date") == "2026-03-04").count() == 1


def _oids(serving):
    return sorted(r.detection_oid for r in serving.collect())


def test_history_outlives_expired_raw_rows(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North")])
    ts = int(T0.timestamp())
    layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    layers.drop_own_partitions(spark, paths, [("raw", T0.date())])
    increment = _messages(spark, [(9, 86400 * 9, 1, _payload(1009, 1, "car", ts + 5))])
    assert _oids(layers.append_increment(spark, increment, locs, paths)) == [1001, 1002, 1003, 1009]
    replayed = layers.replay_raw(spark, paths, locs, T0.date(), dt.date(2026, 3, 4))
    assert _oids(replayed) == [1001, 1002, 1003, 1009]


def test_increment_is_completed_after_a_failure(spark, scratch, monkeypatch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North")])
    ts = int(T0.timestamp())
    layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    increment = _messages(spark, [(7, 50, 1, _payload(1007, 1, "car", ts + 5))])

    def fail(*_):
        raise OSError("lost")

    for step in ("write_processed", "write_serving"):
        with monkeypatch.context() as broken:
            broken.setattr(layers, step, fail)
            try:
                layers.append_increment(spark, increment, locs, paths)
            except OSError:
                pass
    assert _oids(layers.append_increment(spark, increment, locs, paths)) == [1001, 1002, 1003, 1007]
    assert layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS).count() == 6


def test_earlier_delivery_that_arrives_late_takes_over(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North")])
    ts = int(T0.timestamp())
    layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths)
    increment = _messages(spark, [(0, 0, 1, _payload(1001, 1, "van", ts + 86400))])
    serving = layers.append_increment(spark, increment, locs, paths)
    assert _oids(serving) == [1001, 1002, 1003]
    assert serving.where("detection_oid = 1001").first().item_name == "van"
    for path, columns in ((paths.raw, layers.RAW_COLUMNS), (paths.processed, layers.PROCESSED_COLUMNS)):
        copies = layers.read_layer(spark, path, columns).where("detection_oid = 1001")
        assert sorted((r.message_id, r.delivery_attempt, r.is_duplicate) for r in copies.collect()) == [
            (0, 1, False), (1, 1, True), (1, 2, True)
        ]


def test_layers_without_a_valid_message_and_with_a_wrong_clock(spark, scratch):
    locs = locations(spark, [(1, "North")])
    paths = layers.LayerPaths(os.path.join(scratch, "none"))
    assert layers.refresh_layers(spark, _messages(spark, [(3, 3, 1, "not json")]), locs, paths).count() == 0
    paths = layers.LayerPaths(os.path.join(scratch, "clock"))
    micros = int(T0.timestamp()) * 1_000_000
    serving = layers.refresh_layers(spark, _messages(spark, [(1, 1, 1, _payload(1, 1, "car", micros))]), locs, paths)
    assert [(r.timestamp_detected, r.event_time, r.event_date) for r in serving.collect()] == [(micros, None, None)]


def test_new_location_names_rewrite_only_their_dates(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    rows = [*_base_rows(), (5, 86400 * 5, 1, _payload(1004, 9, "cat", int(T0.timestamp()) + 86400 * 5))]
    messages = _messages(spark, rows)
    layers.refresh_layers(spark, messages, locations(spark, [(1, "North"), (2, None), (None, "x")]), paths)
    parts = [f"{layer}/event_date=2026-03-0{d}" for layer in (paths.processed, paths.serving) for d in (4, 6)]
    files_of = lambda: {p: sorted((f, os.path.getmtime(os.path.join(p, f))) for f in os.listdir(p)) for p in parts}
    before = files_of()
    renamed = locations(spark, [(1, "north"), (2, None), (None, "y")])
    report = layers.refresh_location_names(spark, renamed, paths)
    assert [tuple(r) for r in report.collect()] == [(1, dt.date(2026, 3, 1), "North", "north", 2)]
    assert files_of() == before
    full = layers.LayerPaths(os.path.join(scratch, "full"))
    layers.refresh_layers(spark, messages, renamed, full)
    for name, columns in (("processed", layers.PROCESSED_COLUMNS), ("serving", layers.SERVING_COLUMNS)):
        got, want = (sorted(map(repr, layers.read_layer(spark, getattr(p, name), columns).collect())) for p in (paths, full))
        assert got == want
    assert layers.refresh_location_names(spark, renamed, paths).collect() == []


def test_names_are_completed_after_a_failure(spark, scratch, monkeypatch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    layers.refresh_layers(spark, _messages(spark, _base_rows()), locations(spark, [(1, "North")]), paths)
    new = locations(spark, [(1, "N"), (2, "South")])
    with monkeypatch.context() as m:
        m.setattr(layers, "write_serving", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            layers.refresh_location_names(spark, new, paths)
    changed = {(r.geographical_location_oid, r.old_name, r.new_name) for r in layers.refresh_location_names(spark, new, paths).collect()}
    assert changed == {(1, "North", "N"), (2, "Unknown", "South")}
    names = {r[0] for r in layers.read_layer(spark, paths.serving, ["geographical_location"]).collect()}
    assert names == {"N", "South"}


def test_recovered_messages_join_the_layers_for_good(spark, scratch):
    # Made-up payloads with known and unknown faults.
    ts = int(T0.timestamp())
    late = lambda text: text.replace("timestamp_detected", "timestamp")
    rows = [
        *_base_rows(),
        (11, 9, 1, "[" + _payload(2001, 1, "van", ts) + "]"),
        (12, 10, 1, late(_payload(2001, 2, "bus", ts))),
        (13, 11, 1, "[" + late(_payload(2002, 2, "bus", ts + 9)) + "]"),
        (14, 0, 1, "[" + _payload(1001, 2, "bus", ts) + "]"),
        (15, 12, 1, "[" + _payload(2003, 1, "van", ts) + "," + _payload(2004, 1, "van", ts) + "]"),
        (16, 13, 1, late(_payload(2005, 1, "van", "7"))),
    ]
    paths, locs = layers.LayerPaths(os.path.join(scratch, "layers")), locations(spark, [(1, "North"), (2, "South")])
    messages = _messages(spark, rows)
    before = sorted(map(repr, layers.refresh_layers(spark, messages, locs, paths).collect()))
    rejected = msg.dead_letters(msg.parse_messages(messages))
    left = os.path.join(scratch, "letters")
    recovered = dead_letters.recover(spark, rejected, locs, paths, left).collect()
    assert sorted((r.detection_oid, r.message_id, r.geographical_location) for r in recovered) == [(2001, 11, "North"), (2002, 13, "South")]
    assert {r.message_id for r in spark.read.parquet(left).collect()} == {3, 15, 16}
    serving = lambda: sorted(map(repr, layers.read_layer(spark, paths.serving, layers.SERVING_COLUMNS).collect()))
    after = serving()
    assert after == sorted(before + [repr(r) for r in recovered])
    assert dead_letters.recover(spark, rejected, locs, paths, left).collect() == [] and serving() == after
    layers.replay_raw(spark, paths, locs, T0.date(), T0.date() + dt.timedelta(days=9))
    assert serving() == after and layers.rows_per_date(spark, paths).where("NOT replayable").isEmpty()


def _spy_on_writes(monkeypatch, column):
    """Paths to which tables with ``column`` are written from now on, and the plans of these tables."""
    seen, write = [], layers.files.write_table

    def spy(df, path, *args, **kwargs):
        if column in df.columns:
            seen.append((path, df._jdf.queryExecution().executedPlan().toString()))
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(layers.files, "write_table", spy)
    return seen


def test_payloads_are_not_shuffled_into_the_raw_layer(spark, scratch, monkeypatch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North"), (2, "South")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        seen = _spy_on_writes(monkeypatch, "payload")
        layers.refresh_layers(spark, _messages(spark, _base_rows()[:3]), locs, paths)
        raw = [plan for path, plan in seen if path == paths.raw]
        layers.append_increment(spark, _messages(spark, _base_rows()), locs, paths)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    added = [plan for path, plan in seen if path == paths.raw][-1]
    assert len(raw) == 1 and "Exchange hashpartitioning" not in raw[0] + added
    assert layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS).count() == 5


def test_replay_writes_rows_to_the_layers_only(spark, scratch, monkeypatch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North"), (2, "South")])
    before = sorted(layers.refresh_layers(spark, _messages(spark, _base_rows()), locs, paths).collect())
    seen = _spy_on_writes(monkeypatch, "item_name")
    after = layers.replay_raw(spark, paths, locs, T0.date(), T0.date() + dt.timedelta(days=3))
    assert [path for path, _ in seen] == [paths.processed, paths.serving]
    assert sorted(after.collect()) == before

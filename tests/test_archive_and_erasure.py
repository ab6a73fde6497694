"""Archived detections beside the stream's, and the erasure of one camera. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from sightline import schemas
from sightline.plans import backfill, erasure, layers
from tests.helpers import detections, locations, multiset

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DAY = 86400
SECONDS = int(T0.timestamp())


def _message(number, published, detection, camera, day, attempt=1):
    fields = dict(zip([f.name for f in schemas.DETECTIONS.fields], [1, camera, detection, "car", SECONDS + day * DAY]))
    return (number, T0 + dt.timedelta(seconds=published), attempt, None, json.dumps(fields))


MESSAGES = [
    _message(1, 1, 100, 7, 0),
    _message(2, 2, 100, 8, 1),  # another camera delivered detection 100 too, for the next day
    _message(2, 2, 100, 8, 1),  # an exact copy
    _message(3, 3, 101, 7, 2),  # the only detection of its day
    _message(4, 4, 102, 8, 3),
    (5, T0, 1, None, '{"video_camera_oid": 7}'),
    (6, T0, 1, None, '{"video_camera_oid": 77}'),
]
ARCHIVE = [(1, 9, 100, "car", SECONDS), (1, 9, 500, "bus", SECONDS + 5 * DAY), (1, 7, 501, "bus", SECONDS), (1, 9, 502, None, SECONDS)]


@pytest.fixture()
def world(spark, scratch):
    paths = layers.LayerPaths(os.path.join(scratch, "layers"))
    locs = locations(spark, [(1, "North")])
    layers.refresh_layers(spark, spark.createDataFrame(MESSAGES, schemas.MESSAGES), locs, paths)
    return paths, locs


def _held(spark, paths):
    tables = [(paths.raw, layers.RAW_COLUMNS), (paths.processed, layers.PROCESSED_COLUMNS), (paths.serving, layers.SERVING_COLUMNS)]
    return [multiset(layers.read_layer(spark, path, columns).collect()) for path, columns in tables]


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _oids(serving):
    return sorted(r.detection_oid for r in serving.collect())


def test_erased_layers_equal_those_built_without_the_camera(spark, scratch, world):
    paths, locs = world
    unchanged = _files(f"{paths.serving}/event_date=2026-03-04")
    report = {str(r.event_date): tuple(r)[2:] for r in erasure.erase_camera(spark, paths, locs, 7).collect()}
    assert report == {"2026-03-01": (1, 1, 0), "2026-03-03": (1, 1, 0), "None": (1, 0, 0)}
    other = layers.LayerPaths(os.path.join(scratch, "other"))
    rest = [m for m in MESSAGES if '"video_camera_oid": 7,' not in m[4] and '"video_camera_oid": 7}' not in m[4]]
    layers.refresh_layers(spark, spark.createDataFrame(rest, schemas.MESSAGES), locs, other)
    assert _held(spark, paths) == _held(spark, other)
    assert _files(f"{paths.serving}/event_date=2026-03-04") == unchanged

    before = _files(paths.root)
    assert erasure.erase_camera(spark, paths, locs, 7).isEmpty()
    assert _files(paths.root) == before
    layers.replay_raw(spark, paths, locs, T0.date(), dt.date(2026, 3, 9))
    assert _held(spark, paths) == _held(spark, other)


def test_erasure_is_completed_after_a_failure(spark, scratch, world, monkeypatch):
    paths, locs = world
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_erase_serving", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_camera(spark, paths, locs, 7)
    erasure.erase_camera(spark, paths, locs, 7)
    raw, processed, serving = _held(spark, paths)
    assert (sum(raw.values()), sum(processed.values()), sum(serving.values())) == (4, 3, 2)


def test_archive_survives_replays_and_gives_way_to_messages(spark, scratch, world):
    paths, locs = world
    aside = os.path.join(scratch, "aside")
    archive = detections(spark, ARCHIVE)
    serving = backfill.load_archive(spark, archive, locs, paths, aside)
    assert _oids(serving) == [100, 101, 102, 500, 501]
    assert [r.detection_oid for r in spark.read.parquet(aside).collect()] == [502]
    assert serving.where("detection_oid = 500").first().geographical_location == "North"

    before = _files(paths.root)
    backfill.load_archive(spark, archive, locs, paths, aside)
    assert _files(paths.root) == before
    held = _held(spark, paths)
    layers.replay_raw(spark, paths, locs, T0.date(), dt.date(2026, 3, 9))
    assert _held(spark, paths) == held

    late = spark.createDataFrame([_message(9, 9, 500, 8, 1)], schemas.MESSAGES)  # on another day than the archived row
    serving = layers.append_increment(spark, late, locs, paths)
    assert _oids(serving) == [100, 101, 102, 500, 501]
    assert serving.where("detection_oid = 500").first().message_id == 9

    erasure.erase_camera(spark, paths, locs, 7)
    assert _oids(layers.read_layer(spark, paths.serving, layers.SERVING_COLUMNS)) == [100, 102, 500]


def test_second_archive_replaces_only_later_survivors(spark, scratch, world):
    paths, locs = world
    aside = os.path.join(scratch, "aside")
    backfill.load_archive(spark, detections(spark, ARCHIVE), locs, paths, aside)
    earlier = detections(spark, [(1, 9, 500, "van", SECONDS + 4 * DAY), (1, 9, 501, "van", SECONDS + 4 * DAY)])
    serving = backfill.load_archive(spark, earlier, locs, paths, aside)
    got = {r.detection_oid: r.item_name for r in serving.where("message_id IS NULL").collect()}
    assert got == {500: "van", 501: "bus"}


def test_increment_empties_a_date_whose_only_detection_moves(spark, world):
    paths, locs = world
    earlier = spark.createDataFrame([_message(9, 0, 101, 8, 4)], schemas.MESSAGES)  # published before message 3
    serving = layers.append_increment(spark, earlier, locs, paths)
    assert {r.detection_oid: str(r.event_date) for r in serving.collect()} == {100: "2026-03-01", 101: "2026-03-05", 102: "2026-03-04"}
    assert serving.count() == 3


def test_erasure_writes_payloads_to_the_raw_layer_only(spark, world, monkeypatch):
    paths, locs = world
    written, write = [], layers.files.write_table

    def spy(df, path, *args, **kwargs):
        written.extend([path] if "payload" in df.columns else [])
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(layers.files, "write_table", spy)
    erasure.erase_camera(spark, paths, locs, 7)
    assert written == [paths.raw]

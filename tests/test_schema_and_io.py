from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sightline import schemas
from sightline.operators import schema
from sightline.sources import files
from tests.helpers import detections


def _out_rows(spark, rows):
    return spark.createDataFrame(rows, "item_name string, item_rank bigint, geographical_location string")


def test_conform_matches_by_name_and_casts(spark):
    df = _out_rows(spark, [("car", 1, "North")])
    out = schema.conform_schema(df, schemas.TOP_ITEMS_OUTPUT)
    assert out.columns == ["geographical_location", "item_rank", "item_name"]
    assert dict(out.dtypes)["item_rank"] == "int"
    assert out.collect()[0].asDict() == {"geographical_location": "North", "item_rank": 1, "item_name": "car"}


def test_conform_rejects_null_naming_the_column(spark):
    df = _out_rows(spark, [(None, 1, "North")])
    with pytest.raises(PySparkException, match="item_name"):
        schema.conform_schema(df, schemas.TOP_ITEMS_OUTPUT).collect()


def test_conform_rejects_value_that_does_not_cast(spark):
    df = _out_rows(spark, [("car", 2**40, "North")])
    with pytest.raises(PySparkException, match="item_rank"):
        schema.conform_schema(df, schemas.TOP_ITEMS_OUTPUT).collect()


def test_conform_rejects_missing_column_up_front(spark):
    df = _out_rows(spark, [("car", 1, "North")]).drop("item_rank")
    with pytest.raises(ValueError, match="item_rank"):
        schema.conform_schema(df, schemas.TOP_ITEMS_OUTPUT)


def test_null_check_reports_every_declared_column(spark):
    df = detections(spark, [(1, None, 3, None, 5), (None, None, 3, "a", 6)])
    out = {r.column_name: (r.declared_type, r.null_rows, r.passed) for r in schema.null_check(df, schemas.DETECTIONS).collect()}
    assert out == {
        "geographical_location_oid": ("bigint", 1, False),
        "video_camera_oid": ("bigint", 2, False),
        "detection_oid": ("bigint", 0, True),
        "item_name": ("string", 1, False),
        "timestamp_detected": ("bigint", 0, True),
    }


def test_unknown_format_and_mode_rejected_before_io(spark, scratch):
    with pytest.raises(ValueError):
        files.read_table(spark, os.path.join(scratch, "nothing"), "orc")
    df = spark.range(1)
    with pytest.raises(ValueError):
        files.write_table(df, os.path.join(scratch, "x"), "avro")
    with pytest.raises(ValueError):
        files.write_table(df, os.path.join(scratch, "x"), mode="upsert")
    assert not os.path.exists(os.path.join(scratch, "x"))


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "PARQUET", "Csv"])
def test_round_trip_keeps_text_exactly(spark, scratch, fmt):
    # Made-up names with the spacing and Unicode the tables may carry.
    rows = [(" Sønder Kiosk ", 1, "vélo"), ("Ōhashi, \"East\"", 2, "自転車 "), ("Line\nbreak", 3, " car")]
    df = spark.createDataFrame(rows, "geographical_location string, item_rank int, item_name string")
    path = os.path.join(scratch, "out")
    files.write_table(df, path, fmt)
    back = files.read_table(spark, path, fmt)
    got = sorted((r.geographical_location, str(r.item_rank), r.item_name) for r in back.collect())
    want = sorted((a, str(b), c) for a, b, c in rows)
    if fmt.lower() == "csv":
        assert {c for c in back.columns} == {"geographical_location", "item_rank", "item_name"}
        assert all(t == "string" for _, t in back.dtypes)
    assert got == want


def test_csv_reads_empty_text_as_null(spark, scratch):
    df = spark.createDataFrame([("", None)], "a string, b string")
    path = os.path.join(scratch, "empty")
    files.write_table(df, path, "csv")
    assert [tuple(r) for r in files.read_table(spark, path, "csv").collect()] == [(None, None)]


def test_csv_empty_field_reads_as_null_and_casts_by_name(spark, scratch):
    rows = [(1, None, 3, " spaced ", 5)]
    path = os.path.join(scratch, "csv")
    files.write_table(detections(spark, rows), path, "csv")
    back = files.read_declared(spark, path, schemas.DETECTIONS, "csv").collect()
    assert [tuple(r) for r in back] == [(1, None, 3, " spaced ", 5)]


def test_save_modes(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    path = os.path.join(scratch, "modes")
    files.write_table(df, path)
    files.write_table(df, path, mode="overwrite")
    files.write_table(df, path, mode="append")
    files.write_table(df.where(F.lit(False)), path, mode="ignore")
    with pytest.raises(AnalysisException):
        files.write_table(df, path, mode="error")
    assert sorted(r.x for r in files.read_table(spark, path).collect()) == [1, 1, 2, 2]


def test_text_that_does_not_cast_fails_and_names_the_column(spark):
    schema = T.StructType([T.StructField("detection_oid", T.LongType())])
    good = spark.createDataFrame([("7",), ("",), (None,)], "detection_oid string")
    assert [r[0] for r in files.cast_by_name(good, schema).collect()] == [7, None, None]
    bad = spark.createDataFrame([("7",), ("d-1",)], "detection_oid string")
    with pytest.raises(Exception, match="detection_oid"):
        files.cast_by_name(bad, schema).collect()


def test_csv_quotes_outer_spaces_and_splits_plain_files(spark, scratch):
    path = os.path.join(scratch, "csv")
    rows = [(k, f" item {k} ") for k in range(2000)]
    files.write_table(spark.createDataFrame(rows, "id int, name string").coalesce(1), path, "csv")
    (part,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, part)) as f:
        assert f.readlines()[1] == '"0"," item 0 "\n'
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "8k")
    try:
        plain = files.read_table(spark, path, "csv", multi_line=False)
        assert plain.rdd.getNumPartitions() > 1 == files.read_table(spark, path, "csv").rdd.getNumPartitions()
        assert sorted((int(r.id), r.name) for r in plain.collect()) == rows
    finally:
        spark.conf.unset(size)


def test_large_csv_tables_are_read_by_several_tasks(spark, scratch):
    rows = spark.range(1_000_010).coalesce(1)
    files.write_table(rows, f"{scratch}/large", "csv")
    found = files.read_table(spark, f"{scratch}/large", "csv")
    assert len(found.inputFiles()) == 2
    assert found.count() == 1_000_010

"""Erasing one camera's detections from all layered tables, so that no replay brings them back.

A detection that another camera delivered too stays, with its first remaining delivery. Each layer is
mended from what it still holds and from the layer before it, so an erasure that failed half-way is
completed by asking for it again. Files of dates that do not change stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import messages as msg
from sightline.plans import backfill, layers
from sightline.sources import files, workspace

_KEY = "detection_oid"
_CAMERA = "video_camera_oid"
_DELIVERY = [_KEY, "message_id", "delivery_attempt"]


def _dates(column: str, *tables: DataFrame) -> DataFrame:
    """The distinct values of ``column`` in all tables."""
    out = tables[0].select(F.col(column).alias("__sl_date"))
    for table in tables[1:]:
        out = out.union(table.select(column))
    return out.distinct()


def _name_firsts(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """``rows`` with one copy of each delivery in ``firsts`` marked as its detection's first."""
    named = firsts.select(*_DELIVERY)
    others = [c for c in rows.columns if c != "is_duplicate"]
    copies = rows.join(named, _DELIVERY, "left_semi").groupBy(*others).agg(F.count(F.lit(1)).cast("int").alias("n"))
    numbered = copies.select(*others, F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    marked = numbered.withColumn("is_duplicate", F.col("copy") > 1)
    return rows.join(named, _DELIVERY, "left_anti").select(*rows.columns).unionByName(marked.select(*rows.columns))


def _rewrite(
    spark: SparkSession,
    rows: DataFrame,
    firsts: DataFrame,
    path: str,
    columns: list[str],
    date: str,
    dates: DataFrame,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Write the remaining ``rows`` of the layer's ``dates``, with new first deliveries named."""
    staging = workspace.new_folder(spark, "erased")
    dates = layers.stage(dates, f"{staging}/dates")
    named = _name_firsts(layers.of_dates(rows, dates, date), layers.stage(firsts.select(*_DELIVERY), f"{staging}/firsts"))
    layers.replace_dates(named.select(*columns), path, date, dates, write)
    workspace.remove_own_folder(spark, staging)


def _erase_processed(spark: SparkSession, paths: layers.LayerPaths, camera: int) -> None:
    rows = layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS)
    erased, rest = rows.where(F.col(_CAMERA) == camera), rows.where(F.col(_CAMERA) != camera)
    orphans = erased.where(~F.col("is_duplicate"))
    narrow = rest.select(*_DELIVERY, "publish_time", "event_date")
    firsts = msg.first_deliveries(narrow.join(orphans.select(_KEY), _KEY, "left_semi"))
    dates = _dates("event_date", erased, firsts)
    _rewrite(spark, rest, firsts, paths.processed, layers.PROCESSED_COLUMNS, "event_date", dates, layers.write_processed)


def _erase_archive(spark: SparkSession, paths: layers.LayerPaths, camera: int) -> None:
    staging = workspace.new_folder(spark, "erased_archive")
    rows = layers.read_layer(spark, paths.archive, layers.ARCHIVE_COLUMNS)
    dates = layers.stage(_dates("event_date", rows.where(F.col(_CAMERA) == camera)), f"{staging}/dates")
    rest = layers.of_dates(rows.where(F.col(_CAMERA) != camera), dates, "event_date")
    layers.replace_dates(rest, paths.archive, "event_date", dates, backfill.write_archive)
    workspace.remove_own_folder(spark, staging)


def _erase_serving(spark: SparkSession, paths: layers.LayerPaths, locations: DataFrame, camera: int) -> None:
    erased = layers.read_layer(spark, paths.serving, layers.SERVING_COLUMNS).where(F.col(_CAMERA) == camera)
    heirs = [layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS).where(~F.col("is_duplicate"))]
    if workspace.path_exists(spark, paths.archive):
        heirs.append(layers.read_layer(spark, paths.archive, layers.ARCHIVE_COLUMNS))
    moved = [h.join(erased.select(_KEY), _KEY, "left_semi") for h in heirs]
    staging = workspace.new_folder(spark, "erased_dates")
    files.write_table(_dates("event_date", erased, *moved), staging)
    layers.serve_dates(spark, paths, locations, spark.read.parquet(staging))
    workspace.remove_own_folder(spark, staging)


def _erase_raw(spark: SparkSession, paths: layers.LayerPaths, camera: int) -> None:
    rows = layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS)
    hit = _of_camera(camera)
    erased = rows.where(hit)
    orphans = erased.where(F.col("is_valid") & ~F.col("is_duplicate")).select(_KEY)
    processed = layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS).where(~F.col("is_duplicate"))
    firsts = processed.join(orphans, _KEY, "left_semi").withColumn("ingest_date", msg.ingest_date())
    dates = _dates("ingest_date", erased, firsts)
    _rewrite(spark, rows.where(~hit), firsts, paths.raw, layers.RAW_COLUMNS, "ingest_date", dates, layers.write_raw)


def _of_camera(camera: int) -> F.Column:
    """Raw rows of the camera: valid ones with its id, and rejected ones whose payload names it."""
    named = F.col("payload").rlike(f"(^|[^0-9]){camera}([^0-9]|$)")
    return F.coalesce(F.when(F.col("is_valid"), F.col(_CAMERA) == camera).otherwise(named), F.lit(False))


def erase_camera(spark: SparkSession, paths: layers.LayerPaths, locations: DataFrame, camera: int) -> DataFrame:
    """Erase the camera's message rows and archived detections from every layer.

    Rejected messages go too if their payload holds the camera's id as a number of its own. Returns one
    row per event date of erased valid rows: ``erased_rows``, copies counted, and the date's serving rows
    of all cameras before and after. Erased rejected messages are counted in a row without date. A
    second request finds nothing.
    """
    out = workspace.new_folder(spark, "camera_erasure")
    one = F.count(F.lit(1))
    processed = layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS).where(F.col(_CAMERA) == camera)
    rejected = layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS).where(~F.col("is_valid") & _of_camera(camera))
    unnamed = rejected.agg(one.alias("erased_rows")).where("erased_rows > 0")
    dated = processed.groupBy("event_date").agg(one.alias("erased_rows"))
    files.write_table(dated.unionByName(unnamed, allowMissingColumns=True), f"{out}/erased")

    def served(name: str) -> DataFrame:
        per_date = layers.read_layer(spark, paths.serving, ["event_date"]).groupBy("event_date").agg(one.alias(name))
        files.write_table(per_date, f"{out}/{name}")
        return spark.read.schema(per_date.schema).parquet(f"{out}/{name}")

    before = served("serving_before")
    _erase_processed(spark, paths, camera)
    if workspace.path_exists(spark, paths.archive):
        _erase_archive(spark, paths, camera)
    _erase_serving(spark, paths, locations, camera)
    _erase_raw(spark, paths, camera)

    erased = spark.read.schema("event_date date, erased_rows bigint").parquet(f"{out}/erased")
    report = erased.join(before, "event_date", "left").join(served("serving_after"), "event_date", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return report.select(
        "event_date", F.lit(camera).cast("bigint").alias(_CAMERA), "erased_rows", count("serving_before"), count("serving_after")
    )

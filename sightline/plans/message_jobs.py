"""Batch jobs over the ``detection_messages`` bus table (and ``locations``).

Every function takes ``(spark, tables_dir)``. Jobs that build layered tables write them into a
new folder under the session's work folder and return the requested layer read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import messages as msg
from sightline.operators import reports
from sightline.plans import backfill, dead_letters, layers
from sightline.plans.top_detected import load_detections, load_locations, name_locations
from sightline.sources import files, workspace

# Reference date of the retention job.
RETENTION_AS_OF = dt.date(2026, 4, 5)
LATEST_ROWS = 100


def messages_path(tables_dir: str) -> str:
    return f"{tables_dir}/detection_messages.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Bus messages in their declared schema, columns matched by name."""
    return files.read_table(spark, path).select(*[F.col(f.name).cast(f.dataType) for f in schemas.MESSAGES.fields])


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, messages_path(tables_dir))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_locations(spark, f"{tables_dir}/locations.parquet")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.valid_messages(msg.parse_messages(messages(spark, tables_dir)))


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.serving_rows(messages(spark, tables_dir))


def _named_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_locations(_serving(spark, tables_dir), locations(spark, tables_dir))


# --- layered tables ---------------------------------------------------------------------------


def build_layers(spark: SparkSession, tables_dir: str) -> tuple[layers.LayerPaths, DataFrame]:
    """Build raw, processed and serving from all messages into a new folder."""
    paths = layers.LayerPaths(workspace.new_folder(spark, "layers"))
    serving = layers.refresh_layers(spark, messages(spark, tables_dir), locations(spark, tables_dir), paths)
    return paths, serving


def raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message row with parsed fields and validity and duplicate flags, by ingest date."""
    paths = layers.LayerPaths(workspace.new_folder(spark, "layers"))
    layers.land_raw(spark, messages(spark, tables_dir), paths.raw)
    return layers.read_layer(spark, paths.raw, layers.RAW_COLUMNS)


def processed_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw rows with event date and name, partitioned by event date."""
    paths, _ = build_layers(spark, tables_dir)
    return layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS)


def serving_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, unique, named detections partitioned by event date."""
    return build_layers(spark, tables_dir)[1]


def layered_tables_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all three layers from all messages; returns the serving layer."""
    return build_layers(spark, tables_dir)[1]


def retention_tiers(
    spark: SparkSession, tables_dir: str, as_of: dt.date = RETENTION_AS_OF
) -> DataFrame:
    """Route layer partitions to hot, cold or expired tiers by age against ``as_of``.

    Hot and cold partitions are copied to separate tier folders; expired partitions are removed
    from the layers this job built. Returns one row per (layer, partition date).
    """
    paths, _ = build_layers(spark, tables_dir)
    tiers_dir = workspace.new_folder(spark, "tiers")
    tiers = layers.partition_tiers(spark, paths, as_of)
    summary_dir = f"{tiers_dir}/summary"
    tiers.write.mode("overwrite").parquet(summary_dir)
    tiers = spark.read.parquet(summary_dir)
    layers.route_tiers(spark, paths, tiers, tiers_dir)
    layers.drop_own_partitions(spark, paths, layers.expired_partitions(tiers))
    return tiers


def dead_letter_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend rejected messages whose fault is understood and add their detections to the layers.

    Returns the serving rows of the detections that only such messages carried.
    """
    paths, _ = build_layers(spark, tables_dir)
    rejected = msg.dead_letters(msg.parse_messages(messages(spark, tables_dir)))
    letters = workspace.new_folder(spark, "dead_letters")
    return dead_letters.recover(spark, rejected, locations(spark, tables_dir), paths, letters)


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the layers from the messages, then add the batch archive of detections to the serving layer."""
    paths, _ = build_layers(spark, tables_dir)
    archive = load_detections(spark, f"{tables_dir}/detections.parquet")
    set_aside = workspace.new_folder(spark, "archive_set_aside")
    return backfill.load_archive(spark, archive, locations(spark, tables_dir), paths, set_aside)


# --- dashboard queries over the serving rows --------------------------------------------------


def volume_trend_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving detections per UTC hour of event time."""
    return reports.volume_by_hour(_serving(spark, tables_dir))


def volume_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving detections per UTC day and location id."""
    return reports.volume_by_day(_serving(spark, tables_dir), ["geographical_location_oid"])


def location_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving detections per location name, with the number of ids behind each name."""
    return reports.location_breakdown(
        _named_serving(spark, tables_dir), "geographical_location", "geographical_location_oid"
    )


def drill_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving detections by name, item and event date at every roll-up level."""
    counts = _serving(spark, tables_dir).groupBy("geographical_location_oid", "item_name", "event_date")
    named = name_locations(counts.agg(F.count(F.lit(1)).alias("n")), locations(spark, tables_dir))
    return reports.drill_down(named, ["geographical_location", "item_name", "event_date"])


def latest_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recent serving detections with location names."""
    top = reports.latest(_serving(spark, tables_dir), ["event_time", "detection_oid"], LATEST_ROWS)
    named = name_locations(top, locations(spark, tables_dir))
    return named.select(
        "detection_oid",
        "event_time",
        "geographical_location_oid",
        "geographical_location",
        "video_camera_oid",
        "item_name",
    )


def lag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lag per UTC hour of event time over every valid message row."""
    return reports.lag_by_hour(_valid(spark, tables_dir))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split messages into valid and rejected tables, then summarise rows per reason.

    Both tables come from one write, and so from one parse, as the two partitions of a folder.
    """
    parsed = msg.with_event_time(msg.parse_messages(messages(spark, tables_dir)).drop("attributes"))
    out = workspace.new_folder(spark, "dead_letter_split")
    files.write_table(parsed, out, partition_by=["is_valid"])
    return reports.rejection_summary(spark.read.schema("message_id bigint, reason string").parquet(out))


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detection: bus deliveries, distinct messages, redeliveries, first publish time."""
    return reports.deliveries_per_detection(_valid(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reached the bus more than 2 minutes behind the event time already seen."""
    return reports.late_arrivals(_valid(spark, tables_dir))

"""A lasting health record for every micro-batch of the message stream.

Spark keeps the progress of a stream's latest batches only. Here each batch writes its own record to a
table, under its batch number: totals stay right on long runs, and a batch that runs again after a
restart replaces its record.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.timecols import timestamp_to_epoch, utc_date
from sightline.operators.reports import LAG_LIMIT_SECONDS
from sightline.sources import workspace
from sightline.streaming import jobs, sinks
from sightline.streaming.source import parsed_stream, read_message_stream

DUPLICATE_LIMIT = 0.05
_INPUT = ["publish_time", "timestamp_detected", "detection_oid", "is_valid"]
_RECORD = (
    "batch_date date, rows bigint, invalid_rows bigint, duplicate_rows bigint, late_rows bigint, "
    "avg_lag_seconds double, duplicate_alert boolean, processing_seconds double, newest_event_seconds bigint"
)


def read_health_log(spark: SparkSession, path: str) -> DataFrame:
    """One record per micro-batch that had rows, with its ``batch_id``.

    ``late_rows`` are valid rows more than 2 minutes behind the newest event of earlier batches,
    ``duplicate_rows`` valid rows other than the first of their detection id on the stream, and
    ``newest_event_seconds`` is the newest event so far.
    """
    return spark.read.schema(f"{_RECORD}, {sinks.BATCH_ID} bigint").parquet(path).where("rows > 0")


def _newest_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The newest event time of all earlier batches, which the previous record holds."""
    previous = f"{path}/{sinks.BATCH_ID}={batch_id - 1}"
    if not workspace.path_exists(spark, previous):
        return None
    return spark.read.schema(_RECORD).parquet(previous).first()["newest_event_seconds"]


def health_record(batch: DataFrame, newest: int | None) -> DataFrame:
    """One row that sums up a batch of ``jobs.raw_layer_stream``, in a single pass over it."""
    first = F.col(jobs.NEW_ID)
    valid = ~first & F.col("is_valid")
    behind = F.lit(newest).cast("bigint") - F.col("timestamp_detected")
    lag = F.unix_micros("publish_time") / 1e6 - F.col("timestamp_detected")
    counts = batch.agg(
        F.min(utc_date("publish_time")).alias("batch_date"),
        F.count_if(~first).alias("rows"),
        F.count_if(~first & ~F.col("is_valid")).alias("invalid_rows"),
        (F.count_if(valid) - F.count_if(first)).alias("duplicate_rows"),
        F.count_if(valid & (behind > LAG_LIMIT_SECONDS)).alias("late_rows"),
        F.avg(F.when(valid, lag)).alias("avg_lag_seconds"),
        F.greatest(F.max("timestamp_detected"), F.lit(newest).cast("bigint")).alias("newest_event_seconds"),
    )
    valid_rows = F.col("rows") - F.col("invalid_rows")
    return counts.withColumn("duplicate_alert", F.col("duplicate_rows") > DUPLICATE_LIMIT * valid_rows)


def start_health_log(
    spark: SparkSession,
    source: str,
    paths: jobs.StreamPaths,
    trigger: str | None = jobs.TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write a record of every micro-batch to ``paths.landed``; read it with ``read_health_log``."""
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def record(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        summary = health_record(batch, _newest_before(batch.sparkSession, paths.landed, batch_id)).first().asDict()
        summary["processing_seconds"] = time.monotonic() - started
        sinks.land_batch(batch.sparkSession.createDataFrame([summary], _RECORD), batch_id, paths.landed)

    marked = jobs.raw_layer_stream(parsed_stream(stream), _INPUT)
    return sinks.start(marked, "health_log", paths.checkpoint("health_log"), record, trigger)

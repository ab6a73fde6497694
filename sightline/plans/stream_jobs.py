"""Streaming jobs run over the ``detection_messages`` table as a one-file stream source.

Every function takes ``(spark, tables_dir)``, runs its stream over everything the source holds
(``availableNow``), and returns the landed table read back. Deployed, the same ``start_*`` jobs run
with a 10-second trigger over the bus's landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources import workspace
from sightline.streaming import jobs, sinks
from sightline.streaming.source import single_file_pattern

DUPLICATE_LIMIT = 0.05


def message_source(tables_dir: str) -> str:
    return single_file_pattern(f"{tables_dir}/detection_messages.parquet")


def locations_path(tables_dir: str) -> str:
    return f"{tables_dir}/locations.parquet"


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(workspace.new_folder(spark, name))


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid parsed messages with event time, every delivery kept."""
    paths = _paths(spark, "stream_ingest")
    jobs.await_all(jobs.start_ingest(spark, message_source(tables_dir), paths, trigger=None))
    return sinks.read_landed(spark, paths.landed, jobs.VALID_COLUMNS)


def stream_sink_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed stream landed by batch id, so restarts and replays neither lose nor repeat rows."""
    paths = _paths(spark, "stream_sink")
    source = message_source(tables_dir)
    jobs.await_all(jobs.start_ingest(spark, source, paths, trigger=None))
    # A restart on the same checkpoint finds nothing new and lands nothing twice.
    jobs.await_all(jobs.start_ingest(spark, source, paths, trigger=None))
    return sinks.read_landed(spark, paths.landed, jobs.VALID_COLUMNS)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages deduplicated on detection id with a 2-minute watermark."""
    paths = _paths(spark, "stream_dedup")
    jobs.await_all(jobs.start_ingest(spark, message_source(tables_dir), paths, trigger=None, dedup=True))
    return sinks.read_landed(spark, paths.landed, jobs.VALID_COLUMNS)


def stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid message with its location name from a static, reloadable lookup."""
    paths = _paths(spark, "stream_enrich")
    queries, _ = jobs.start_enrich(
        spark, message_source(tables_dir), locations_path(tables_dir), paths, trigger=None
    )
    jobs.await_all(queries)
    return sinks.read_landed(spark, paths.landed, [*jobs.VALID_COLUMNS, "geographical_location"])


def stream_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages with their rejection reason, in their own table."""
    paths = _paths(spark, "stream_dead_letter")
    jobs.await_all(jobs.start_dead_letter_only(spark, message_source(tables_dir), paths, trigger=None))
    return sinks.read_landed(spark, paths.dead_letter, jobs.DEAD_LETTER_COLUMNS)


def detection_stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job: parse, divert invalid messages, dedup within 2 minutes, name, land."""
    paths = _paths(spark, "detection_stream")
    queries, _ = jobs.start_detection_enrich(
        spark, message_source(tables_dir), locations_path(tables_dir), paths, trigger=None
    )
    jobs.await_all(queries)
    return sinks.read_landed(spark, paths.landed, jobs.ENRICHED_COLUMNS)


def stream_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message in the raw layer with validity and duplicate flags, by ingestion date."""
    paths = _paths(spark, "stream_raw")
    jobs.await_all(jobs.start_raw_layer(spark, message_source(tables_dir), paths, trigger=None))
    return sinks.read_landed(spark, paths.landed, jobs.RAW_STREAM_COLUMNS)


def stream_duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid deliveries that the stream dedup drops, from the counts of each micro-batch."""
    paths = _paths(spark, "stream_duplicate_rate")
    (query,) = jobs.start_duplicate_rate(spark, message_source(tables_dir), paths, trigger=None)
    query.awaitTermination()
    landed = spark.read.schema("valid_rows bigint, emitted_rows bigint").parquet(paths.landed)
    counts = landed.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in landed.columns])
    dup = F.col("valid_rows") - F.col("emitted_rows")
    rate = F.when(F.col("valid_rows") == 0, F.lit(0.0)).otherwise(dup / F.col("valid_rows"))
    return counts.select(
        "valid_rows",
        "emitted_rows",
        dup.alias("duplicate_rows"),
        rate.alias("duplicate_rate"),
        (rate > DUPLICATE_LIMIT).alias("over_limit"),
    )


def stream_lag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch event lag, processing latency and a 2-minute alert."""
    paths = _paths(spark, "stream_lag")
    jobs.await_all(jobs.start_lag_metrics(spark, message_source(tables_dir), paths, trigger=None))
    return spark.read.parquet(paths.landed)

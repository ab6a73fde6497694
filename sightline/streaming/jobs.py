"""Streaming jobs over bus messages.

Each ``start_*`` function starts its queries and returns their handles; ``trigger=None`` runs the
queries over what the source holds and stops (``availableNow``), any other value is the
micro-batch interval. Landed tables carry a ``batch_id`` partition so that replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.timecols import utc_date
from sightline.operators import messages as msg
from sightline.operators.reports import LAG_LIMIT_SECONDS
from sightline.plans.top_detected import load_locations
from sightline.sources import workspace
from sightline.streaming import sinks
from sightline.streaming.operators import LocationNames, dedup_stream, hourly_counts
from sightline.streaming.source import (
    dead_letter_stream,
    parsed_stream,
    read_message_stream,
    valid_stream,
)

TRIGGER = "10 seconds"
NEW_ID = "__sl_new_id_marker"
_RAW_INPUT = ["message_id", "publish_time", "delivery_attempt", "detection_oid", "is_valid"]

VALID_COLUMNS = [
    "message_id",
    "publish_time",
    "delivery_attempt",
    *msg.FIELD_NAMES,
    "event_time",
]
ENRICHED_COLUMNS = [
    "detection_oid",
    "geographical_location_oid",
    "video_camera_oid",
    "item_name",
    "timestamp_detected",
    "event_time",
    "geographical_location",
    "publish_time",
]
DEAD_LETTER_COLUMNS = ["message_id", "publish_time", "delivery_attempt", "payload", "reason"]
RAW_STREAM_COLUMNS = [
    "message_id",
    "publish_time",
    "delivery_attempt",
    "detection_oid",
    "is_valid",
    "is_duplicate",
    "ingest_date",
]


@dataclass(frozen=True)
class StreamPaths:
    """Output tables and checkpoints of a streaming job under one root."""

    root: str

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def dead_letter(self) -> str:
        return f"{self.root}/dead_letter"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``trigger=None`` to finish."""
    for q in queries:
        q.awaitTermination()


def start_dead_letters(stream: DataFrame, paths: StreamPaths, trigger: str | None) -> StreamingQuery:
    """Divert invalid messages with their reason into the dead-letter table."""
    return sinks.start(
        dead_letter_stream(stream).select(*DEAD_LETTER_COLUMNS),
        "dead_letters",
        paths.checkpoint("dead_letters"),
        sinks.batch_lander(paths.dead_letter),
        trigger,
    )


def start_live_table(
    spark: SparkSession,
    source: str,
    locations_path: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    names: LocationNames | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, LocationNames]:
    """Drop repeated detections within 2 minutes of event time, attach location names and land each
    batch of valid messages idempotently. ``live_table`` adds what the watermark drops."""
    workspace.work_root(spark)
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    names = names or LocationNames(lambda: load_locations(spark, locations_path))

    def enrich(batch: DataFrame, _batch_id: int) -> DataFrame:
        return names.attach(batch).select(*ENRICHED_COLUMNS)

    query = sinks.start(
        dedup_stream(valid_stream(stream)),
        "detections",
        paths.checkpoint("detections"),
        sinks.batch_lander(paths.landed, enrich),
        trigger,
    )
    return query, names


def start_detection_enrich(
    spark: SparkSession,
    source: str,
    locations_path: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    names: LocationNames | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[list[StreamingQuery], LocationNames]:
    """Parse messages, divert invalid ones, drop repeated detections within 2 minutes of event
    time, attach location names and land each batch idempotently.

    Returns the running queries and the lookup, whose ``request_reload`` makes the next batch read
    the locations table again.
    """
    main, names = start_live_table(spark, source, locations_path, paths, trigger, names, max_files_per_trigger)
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return [main, start_dead_letters(stream, paths, trigger)], names


def start_ingest(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    dedup: bool = False,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Land valid parsed messages (optionally deduplicated on detection id) exactly once."""
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    valid = valid_stream(stream)
    out = dedup_stream(valid) if dedup else valid
    q = sinks.start(
        out.select(*VALID_COLUMNS),
        "ingest",
        paths.checkpoint("ingest"),
        sinks.batch_lander(paths.landed),
        trigger,
    )
    return [q]


def start_enrich(
    spark: SparkSession,
    source: str,
    locations_path: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
) -> tuple[list[StreamingQuery], LocationNames]:
    """Attach location names to every valid message (no dedup); reloadable lookup."""
    workspace.work_root(spark)
    stream = read_message_stream(spark, source)
    names = LocationNames(lambda: load_locations(spark, locations_path))

    def enrich(batch: DataFrame, _batch_id: int) -> DataFrame:
        return names.attach(batch).select(*VALID_COLUMNS, "geographical_location")

    q = sinks.start(
        valid_stream(stream),
        "enrich",
        paths.checkpoint("enrich"),
        sinks.batch_lander(paths.landed, enrich),
        trigger,
    )
    return [q], names


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Per-location detection counts in hourly event-time windows after the stream dedup; each
    window is landed once, when the watermark passes its end."""
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = hourly_counts(dedup_stream(valid_stream(stream)))
    q = sinks.start(
        counts, "hourly_counts", paths.checkpoint("hourly_counts"), sinks.batch_lander(paths.landed), trigger
    )
    return [q]


def start_dead_letter_only(
    spark: SparkSession, source: str, paths: StreamPaths, trigger: str | None = TRIGGER
) -> list[StreamingQuery]:
    """Only the dead-letter branch: invalid messages with their reason."""
    return [start_dead_letters(read_message_stream(spark, source), paths, trigger)]


def raw_layer_stream(parsed: DataFrame, columns: Sequence[str] = _RAW_INPUT) -> DataFrame:
    """Every parsed message, plus one marker row per detection id first seen in this micro-batch.

    The markers come from Spark's streaming deduplication on ``detection_oid``. It has no watermark,
    so an id is known for good and a first delivery is recognised however late it arrives. The ids
    live in the state store, versioned with the checkpoint; on long streams use the RocksDB provider,
    which keeps them on disk. ``flag_raw_batch`` turns a batch of this stream into raw-layer rows.
    """
    rows = parsed.select(*columns)
    new_ids = rows.where(F.col("is_valid")).dropDuplicates(["detection_oid"])
    return rows.withColumn(NEW_ID, F.lit(False)).unionByName(new_ids.withColumn(NEW_ID, F.lit(True)))


def flag_raw_batch(batch: DataFrame) -> DataFrame:
    """Raw-layer rows of one batch of ``raw_layer_stream``.

    A valid row is a duplicate unless its detection id is new in this batch and the row is that
    id's first delivery within the batch (earliest publish time, then message id, then attempt).
    Both steps only touch the batch; a replayed batch reads the dedup state as it was before it
    and gets the same flags.
    """
    rows = batch.where(~F.col(NEW_ID)).drop(NEW_ID)
    new_ids = batch.where(F.col(NEW_ID)).select(F.col("detection_oid").alias("__sl_new_id")).distinct()
    first = msg.flag_first_deliveries(rows)
    marked = first.join(new_ids, first["detection_oid"] == new_ids["__sl_new_id"], "left")
    is_duplicate = F.col("is_valid") & (F.col("is_duplicate") | F.col("__sl_new_id").isNull())
    return marked.withColumn("is_duplicate", is_duplicate).withColumn(
        "ingest_date", utc_date("publish_time")
    ).select(*RAW_STREAM_COLUMNS)


def start_raw_layer(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Land every message in the raw layer by ingestion date. A valid message is a duplicate
    unless it is the first delivery of a detection id that no earlier batch held."""
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    q = sinks.start(
        raw_layer_stream(parsed_stream(stream)),
        "raw_layer",
        paths.checkpoint("raw_layer"),
        sinks.batch_lander(
            paths.landed, lambda batch, _id: flag_raw_batch(batch), ["ingest_date"], persist=True
        ),
        trigger,
    )
    return [q]


def start_duplicate_rate(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Land per micro-batch how many valid rows enter the stream dedup and how many leave it."""
    valid = valid_stream(read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    entering = valid.select("event_time", F.lit(False).alias("__sl_kept"))
    leaving = dedup_stream(valid).select("event_time", F.lit(True).alias("__sl_kept"))

    def count(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.agg(F.count_if(~F.col("__sl_kept")).alias("valid_rows"), F.count_if("__sl_kept").alias("emitted_rows"))

    q = sinks.start(
        entering.unionByName(leaving),
        "duplicate_rate",
        paths.checkpoint("duplicate_rate"),
        sinks.batch_lander(paths.landed, count),
        trigger,
    )
    return [q]


def start_lag_metrics(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    trigger: str | None = TRIGGER,
    limit_seconds: int = LAG_LIMIT_SECONDS,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Per micro-batch: event lag (publish minus event time), processing latency (processing
    time minus publish time) and an alert when either exceeds ``limit_seconds``."""
    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def summarize(batch: DataFrame, _batch_id: int) -> DataFrame:
        lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")).cast("double") / 1e6
        latency = (F.unix_micros(F.current_timestamp()) - F.unix_micros("publish_time")).cast("double") / 1e6
        out = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.count_if(lag > limit_seconds).alias("late_rows"),
            F.avg(latency).alias("avg_latency_seconds"),
            F.max(latency).alias("max_latency_seconds"),
            F.current_timestamp().alias("processed_at"),
        )
        return out.withColumn(
            "alert",
            F.coalesce(F.col("max_lag_seconds") > limit_seconds, F.lit(False))
            | F.coalesce(F.col("max_latency_seconds") > limit_seconds, F.lit(False)),
        )

    q = sinks.start(
        valid_stream(stream),
        "lag_metrics",
        paths.checkpoint("lag_metrics"),
        sinks.batch_lander(paths.landed, summarize),
        trigger,
    )
    return [q]


def watermark_drops(query: StreamingQuery) -> list[dict]:
    """Per batch: input rows, rows dropped by the watermark and the watermark itself."""
    out = []
    for p in query.recentProgress:
        dropped = sum(int(s.numRowsDroppedByWatermark or 0) for s in (p.stateOperators or []))
        out.append(
            {
                "batch_id": int(p.batchId),
                "input_rows": int(p.numInputRows or 0),
                "dropped_by_watermark": dropped,
                "watermark": (p.eventTime or {}).get("watermark"),
            }
        )
    return out


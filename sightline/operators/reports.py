"""Dashboard and monitoring queries over detections and bus messages.

All are aggregations with map-side combining, except ``latest`` (a global top-k, which Spark
plans as a per-partition top-k followed by a merge) and ``late_arrivals`` (a running maximum in
publish order, computed as a distributed prefix scan).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.timecols import timestamp_to_epoch, utc_date, utc_hour_start

LAG_LIMIT_SECONDS = 120


def volume_by_hour(rows: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows per UTC hour: ``period_start`` and ``detections``; empty hours are absent."""
    return rows.groupBy(utc_hour_start(time_col).alias("period_start")).agg(
        F.count(F.lit(1)).alias("detections")
    )


def volume_by_day(rows: DataFrame, group: Sequence[str], time_col: str = "event_time") -> DataFrame:
    """Rows per (UTC day, group): ``event_date``, the group columns and ``detections``."""
    return rows.groupBy(utc_date(time_col).alias("event_date"), *group).agg(
        F.count(F.lit(1)).alias("detections")
    )


def location_breakdown(named: DataFrame, name: str, key: str) -> DataFrame:
    """Rows per name (NULL one group): ``detections`` and ``location_ids`` (distinct ids, NULL
    counting as one id)."""
    per_id = named.groupBy(name, key).agg(F.count(F.lit(1)).alias("__sl_n"))
    return per_id.groupBy(name).agg(
        F.sum("__sl_n").cast("long").alias("detections"),
        F.count(F.lit(1)).alias("location_ids"),
    )


def drill_down(
    counts: DataFrame, dimensions: Sequence[str], measure: str = "detections", count: str = "n"
) -> DataFrame:
    """Sums of ``count`` at every roll-up level of ``dimensions``: level 0 groups by all of them, each
    further level drops the last remaining one, the last level is the grand total. Every row is
    repeated once per level, so count the rows first."""
    return counts.rollup(*dimensions).agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.coalesce(F.sum(count), F.lit(0)).alias(measure),
    ).select(*dimensions, "level", measure)


def latest(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` descending (all rows when fewer)."""
    return rows.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def lag_by_hour(
    valid: DataFrame,
    event_col: str = "event_time",
    ingest_col: str = "publish_time",
    limit_seconds: int = LAG_LIMIT_SECONDS,
) -> DataFrame:
    """Per UTC hour of event time: rows, average and maximum lag in seconds, rows lagging above
    ``limit_seconds`` and their share. Lag is ingestion time minus event time."""
    lag = (F.unix_micros(F.col(ingest_col)) - F.unix_micros(F.col(event_col))).cast("double") / 1e6
    return (
        valid.withColumn("__sl_lag", lag)
        .groupBy(utc_hour_start(event_col).alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("__sl_lag").alias("avg_lag_seconds"),
            F.max("__sl_lag").alias("max_lag_seconds"),
            F.count_if(F.col("__sl_lag") > limit_seconds).alias("late_rows"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def rejection_summary(parsed: DataFrame) -> DataFrame:
    """Rows and distinct message ids per rejection reason ('valid' for accepted rows)."""
    return parsed.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("message_id").alias("messages")
    )


def deliveries_per_detection(valid: DataFrame) -> DataFrame:
    """Per detection id: deliveries, distinct messages, redeliveries and the first publish time."""
    return valid.groupBy("detection_oid").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_if(F.col("delivery_attempt") > 1).alias("redeliveries"),
        F.min("publish_time").alias("first_publish_time"),
    )


# --- late arrivals: a running maximum over the publish order ---------------------------------

_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("detection_oid", T.LongType()),
        T.StructField("event_s", T.LongType()),
        T.StructField("publish_us", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("local_max_s", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("is_summary", T.BooleanType()),
    ]
)


def _scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one sorted range partition: the greatest event time of the rows strictly before
    each row, then one summary row holding the partition's greatest event time."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    running = None
    for pdf in batches:
        if pdf.empty:
            continue
        ev = pdf["event_s"].astype("int64")
        cum = ev.cummax()
        before = cum.shift(1)
        if running is not None:
            before = before.fillna(running).clip(lower=running)
            cum = cum.clip(lower=running)
        running = int(cum.iloc[-1])
        out = pdf.assign(local_max_s=before.astype("Int64"), part=part, is_summary=False)
        yield out[[f.name for f in _SCAN_SCHEMA.fields]]
    if running is not None:
        yield pd.DataFrame(
            {
                "message_id": pd.array([None], dtype="Int64"),
                "delivery_attempt": pd.array([None], dtype="Int32"),
                "detection_oid": pd.array([None], dtype="Int64"),
                "event_s": pd.array([None], dtype="Int64"),
                "publish_us": pd.array([None], dtype="Int64"),
                "copies": pd.array([None], dtype="Int64"),
                "local_max_s": pd.array([running], dtype="Int64"),
                "part": pd.array([part], dtype="Int32"),
                "is_summary": [True],
            }
        )


def late_arrivals(valid: DataFrame, limit_seconds: int = LAG_LIMIT_SECONDS) -> DataFrame:
    """Valid rows whose event time is more than ``limit_seconds`` below ``max_seen``, the greatest
    event time among valid rows strictly before them in (publish_time, message_id,
    delivery_attempt) order; exact copies are not before each other.

    Plan: collapse exact copies into one row with their number; range-partition by the order and sort
    each partition; one pass per partition yields each row's running maximum and the partition's
    maximum; the result is checkpointed so both uses see the same partitions; maxima of earlier
    partitions (one row per partition) are combined with a small window and broadcast back; late
    messages are repeated as often as they were delivered.
    """
    # Ship the partition scan with the task instead of importing this package on the workers.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    order = ["publish_us", "message_id", "delivery_attempt"]
    distinct = valid.groupBy(
        "message_id",
        "delivery_attempt",
        "detection_oid",
        timestamp_to_epoch("event_time").alias("event_s"),
        F.unix_micros("publish_time").alias("publish_us"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    ranged = distinct.repartitionByRange(*order).sortWithinPartitions(*order)
    scanned = ranged.mapInPandas(_scan_partition, _SCAN_SCHEMA).checkpoint()
    summaries = scanned.where(F.col("is_summary")).select("part", F.col("local_max_s").alias("pmax"))
    prior = summaries.withColumn(
        "prior_max_s",
        F.max("pmax").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("part", "prior_max_s")
    # One row per partition of the scan: bounded by the partition count.
    rows = scanned.where(~F.col("is_summary")).join(F.broadcast(prior), "part")
    max_seen = F.greatest(F.col("prior_max_s"), F.col("local_max_s"))
    late = rows.withColumn("max_seen_s", max_seen).where(F.col("max_seen_s") - F.col("event_s") > limit_seconds)
    return late.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "message_id",
        "delivery_attempt",
        "detection_oid",
        F.timestamp_seconds("event_s").alias("event_time"),
        F.timestamp_micros("publish_us").alias("publish_time"),
        F.timestamp_seconds("max_seen_s").alias("max_seen"),
        (F.col("max_seen_s") - F.col("event_s")).alias("behind_seconds"),
    )

"""Repair of the live detection table against the full message history.

The live stream forgets a detection id once its 2-minute watermark has passed. A detection whose only
deliveries came later than that is missing from the live table, and one that was delivered again long
after its first copy may be there twice. The bus archive holds every message, so a batch job can
settle both: afterwards each valid detection is in the live table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import dedup
from sightline.operators import messages as msg
from sightline.plans.top_detected import name_locations
from sightline.sources import files, workspace
from sightline.streaming import jobs, sinks

_KEY = "detection_oid"
_BATCH = sinks.BATCH_ID


def _stage(df: DataFrame, path: str) -> DataFrame:
    files.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lost_detections(live: DataFrame, messages: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid detections of ``messages`` whose id is not in ``live``: one row per id, from its first
    delivery, named and with the columns of the live table."""
    valid = msg.valid_messages(msg.parse_messages(messages))
    missing = valid.join(live.select(_KEY), _KEY, "left_anti")  # before the first deliveries are sought: few are left
    return name_locations(msg.first_deliveries(missing), locations).select(*jobs.ENRICHED_COLUMNS)


def remove_repeats(spark: SparkSession, live_path: str) -> None:
    """Leave one row per detection id in the live table: the one published first.

    Only the micro-batch partitions that hold a repeated id are rewritten. Rewriting them again after
    a failure gives the same rows.
    """
    live = sinks.read_batches(spark, live_path, jobs.ENRICHED_COLUMNS)
    repeated = live.groupBy(_KEY).count().where("count > 1").select(_KEY)
    staging = workspace.new_folder(spark, "live_repeats")
    copies = _stage(live.join(repeated, _KEY, "left_semi").select(*live.columns), f"{staging}/copies")
    batches = [r[0] for r in copies.select(_BATCH).distinct().collect()]
    if batches:
        first = dedup.keep_unique(copies, [_KEY], ["publish_time", _BATCH])
        others = live.where(F.col(_BATCH).isin(batches)).join(copies.select(_KEY), _KEY, "left_anti")
        kept = _stage(others.select(*live.columns).unionByName(first), f"{staging}/kept")
        filled = {r[0] for r in kept.select(_BATCH).distinct().collect()}
        files.write_table(kept, live_path, partition_by=[_BATCH], dynamic_partitions=True)
        for batch in set(batches) - filled:  # all of its rows were repeats
            files.write_table(kept.where("false").drop(_BATCH), f"{live_path}/{_BATCH}={batch}")
    workspace.remove_own_folder(spark, staging)


def repair_live_table(
    spark: SparkSession, live_path: str, messages: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add the detections that the stream lost and drop repeated ones; returns the added rows.

    The added rows form a partition of their own, numbered below zero, where no micro-batch lands. A
    second repair finds nothing to add or drop. The stream may go on meanwhile: what it lands during
    a repair is left to the next one.
    """
    live = sinks.read_batches(spark, live_path, jobs.ENRICHED_COLUMNS)
    lost = _stage(lost_detections(live, messages, locations), workspace.new_folder(spark, "live_lost"))
    if not lost.isEmpty():
        lowest = live.agg(F.min(_BATCH)).first()[0]
        sinks.land_batch(lost, min(lowest or 0, 0) - 1, live_path)
    remove_repeats(spark, live_path)
    return lost

"""Loading a batch archive of detections beside the stream's, so that dashboards cover one history.

Archived detections are kept in a folder of their own next to the raw layer, one row per detection id.
The serving layer is always derived from the processed rows and this folder. A replay, a refresh or an
increment therefore keeps them, and a message that arrives later takes the place of the archived row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.timecols import utc_date_of_epoch
from sightline.operators import messages as msg
from sightline.plans import layers
from sightline.plans.top_detected import detection_survivors
from sightline.sources import files, workspace

_KEY = "detection_oid"


def write_archive(rows: DataFrame, path: str) -> None:
    """Archived detections partitioned by event date; only the dates present are replaced."""
    files.write_table(rows, path, partition_by=["event_date"], dynamic_partitions=True)


def _merge(spark: SparkSession, new: DataFrame, path: str, staging: str) -> None:
    """Merge ``new`` into the archive, keeping one survivor per id; only changed dates are written."""
    if not workspace.path_exists(spark, path):
        write_archive(new, path)
        return
    new = layers.stage(new, f"{staging}/new")
    held = layers.read_layer(spark, path, layers.ARCHIVE_COLUMNS)
    known = held.join(new, _KEY, "left_semi").select(*held.columns)
    merged = detection_survivors(known.unionByName(new))
    dates = layers.stage(layers.differing_dates(known, merged), f"{staging}/archive_dates")
    others = layers.of_dates(held, dates, "event_date").join(new, _KEY, "left_anti")
    rows = others.select(*held.columns).unionByName(layers.of_dates(merged, dates, "event_date"))
    layers.replace_dates(rows, path, "event_date", dates, write_archive)


def load_archive(
    spark: SparkSession, archive: DataFrame, locations: DataFrame, paths: layers.LayerPaths, set_aside_path: str
) -> DataFrame:
    """Add archived detections to existing layers; returns the whole serving layer afterwards.

    Rows with a NULL in any detection field go to ``set_aside_path``. A detection that a valid message
    carries keeps the message's row. Archived rows have NULL as message id and publish time. Only event
    dates that change are rewritten: loading the same archive again changes nothing, and completes a
    load that failed half-way.
    """
    staging = workspace.new_folder(spark, "backfill")
    fields = archive.select(*msg.FIELD_NAMES)
    incomplete = F.greatest(*[F.col(c).isNull() for c in msg.FIELD_NAMES])
    files.write_table(fields.where(incomplete), set_aside_path)
    survivors = detection_survivors(fields.where(~incomplete))
    dated = survivors.withColumn("event_date", utc_date_of_epoch("timestamp_detected"))
    _merge(spark, dated.select(*layers.ARCHIVE_COLUMNS), paths.archive, staging)

    expected = layers.stage(layers.archived_detections(spark, paths, locations), f"{staging}/expected")
    served = layers.read_layer(spark, paths.serving, layers.SERVING_COLUMNS).where(F.col("message_id").isNull())
    dates = layers.stage(layers.differing_dates(expected, served), f"{staging}/dates")
    layers.serve_dates(spark, paths, locations, dates, expected)
    workspace.remove_own_folder(spark, staging)
    return layers.read_layer(spark, paths.serving, layers.SERVING_COLUMNS)

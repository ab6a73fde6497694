"""Layered detection tables: raw, processed and serving.

* Raw: every bus message row with its parsed fields, ``is_valid`` and ``is_duplicate``,
  partitioned by ``ingest_date`` (UTC date of the publish time). Nothing is dropped.
* Processed: valid raw rows with ``event_time``, ``event_date`` and the location name, duplicates
  still flagged, partitioned by ``event_date`` and clustered by location within each date.
* Serving: valid, unique, named detections (one per detection id, from its first delivery),
  partitioned by ``event_date``.

Processed and serving are written with dynamic partition overwrite, so a refresh, a replay or an
increment rewrites exactly the event dates it produces and leaves every other date untouched.

Raw rows expire long before processed ones. An increment therefore merges into the processed rows,
and a replay leaves dates alone whose raw rows are no longer complete.

Detections from a batch archive may lie beside the raw layer (see ``sightline.plans.backfill``). The
serving layer shows those that no valid message carries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.ordering import nulls_last_struct
from sightline.functions.payload import PAYLOAD_FIELDS
from sightline.functions.timecols import date_to_epoch, utc_date_of_epoch
from sightline.operators import marks
from sightline.operators import messages as msg
from sightline.plans.top_detected import LOCATION_ID as _LOCATION
from sightline.plans.top_detected import LOCATION_NAME, name_locations
from sightline.schemas import MESSAGE_FIRST_DELIVERY_ORDER
from sightline.sources import files, workspace

_TYPES = {
    "message_id": "bigint",
    "publish_time": "timestamp",
    "delivery_attempt": "int",
    "payload": "string",
    **dict(PAYLOAD_FIELDS),
    "is_valid": "boolean",
    "is_duplicate": "boolean",
    "ingest_date": "date",
    "event_time": "timestamp",
    "event_date": "date",
    "geographical_location": "string",
}
RAW_COLUMNS = [
    "message_id",
    "publish_time",
    "delivery_attempt",
    "payload",
    *msg.FIELD_NAMES,
    "is_valid",
    "is_duplicate",
    "ingest_date",
]
PROCESSED_COLUMNS = [
    "message_id",
    "publish_time",
    "delivery_attempt",
    *msg.FIELD_NAMES,
    "event_time",
    "event_date",
    "geographical_location",
    "is_duplicate",
]
SERVING_COLUMNS = [
    "detection_oid",
    "geographical_location_oid",
    "video_camera_oid",
    "item_name",
    "timestamp_detected",
    "event_time",
    "event_date",
    "geographical_location",
    "message_id",
    "publish_time",
]

ARCHIVE_COLUMNS = [*msg.FIELD_NAMES, "event_date"]

# What identifies a delivery; rows equal in both are exact copies.
_DELIVERY = ["message_id", "delivery_attempt"]


@dataclass(frozen=True)
class LayerPaths:
    """Folders of the three layers, and of archived detections, under one root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


# --- building the layers as DataFrames --------------------------------------------------------


def flagged_raw(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Raw rows of a numbered table of parsed messages; valid rows not marked in ``firsts`` are duplicates."""
    flagged = marks.flag_marked(rows, firsts, "__sl_first")
    flagged = flagged.withColumn("is_duplicate", F.col("is_valid") & ~F.col("__sl_first"))
    return flagged.withColumn("ingest_date", msg.ingest_date()).select(*RAW_COLUMNS)


def processed_layer(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid raw rows with event time, event date and location name; duplicates kept, flagged."""
    valid = raw.where(F.col("is_valid"))
    timed = msg.with_event_time(valid).withColumn(
        "event_date", utc_date_of_epoch("timestamp_detected")
    )
    return name_locations(timed, locations).select(*PROCESSED_COLUMNS)


def serving_layer(processed: DataFrame) -> DataFrame:
    """Processed rows that are first deliveries: one per detection id."""
    return processed.where(~F.col("is_duplicate")).select(*SERVING_COLUMNS)


# --- writing and reading ----------------------------------------------------------------------


def write_raw(raw: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Raw rows partitioned by ingest date; ``overwrite`` replaces only the dates written."""
    files.write_table(raw, path, mode=mode, partition_by=["ingest_date"], dynamic_partitions=True)


def write_processed(processed: DataFrame, path: str) -> None:
    """Processed rows partitioned by event date, sorted by location within each date.

    Range partitioning on (event date, location) spreads a busy date over several tasks and
    leaves each file sorted by location, instead of one task and one file per date.
    """
    clustered = processed.repartitionByRange("event_date", "geographical_location_oid").sortWithinPartitions(
        "event_date", "geographical_location_oid"
    )
    files.write_table(clustered, path, partition_by=["event_date"], dynamic_partitions=True)


def write_serving(serving: DataFrame, path: str) -> None:
    """Serving rows partitioned by event date; only the dates present are replaced."""
    files.write_table(serving, path, partition_by=["event_date"], dynamic_partitions=True)


def read_layer(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A written layer with its columns in declared order; one without rows reads as empty."""
    schema = ", ".join(f"{c} {_TYPES[c]}" for c in columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


def of_dates(rows: DataFrame, dates: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among ``dates`` (column ``__sl_date``); NULL is a date of its own."""
    return rows.join(dates, rows[column].eqNullSafe(dates["__sl_date"]), "left_semi")


def differing_dates(x: DataFrame, y: DataFrame) -> DataFrame:
    """Event dates whose rows differ between two tables of the same columns.

    The rows of a date are compared by their number and the sum of their hashes, so none is shuffled.
    """
    row = F.xxhash64(*x.columns, *[F.col(c).isNull() for c in x.columns]).cast("decimal(38,0)")
    signed = [t.select(F.col("event_date").alias("__sl_date"), F.lit(n).alias("n"), (row * n).alias("h")) for t, n in ((x, 1), (y, -1))]
    sums = signed[0].union(signed[1]).groupBy("__sl_date").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return sums.where("n != 0 OR h != 0").select("__sl_date")


def replace_dates(
    rows: DataFrame, path: str, column: str, dates: DataFrame, write: Callable[[DataFrame, str], None]
) -> None:
    """Write ``rows`` over the partitions ``dates`` of a layer; those left without rows become empty.

    ``rows`` may be read from the layer itself: its files are replaced after all tasks have ended.
    """
    folder = lambda date: F.coalesce(F.col(date).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    days = {day for (day,) in dates.select(folder("__sl_date")).distinct().collect()}  # partitions of the layer
    if not days:
        return
    filled = {day for (day,) in rows.select(folder(column)).distinct().collect()}
    write(rows, path)
    for day in days - filled:
        emptied = f"{path}/{column}={day}"
        if workspace.path_exists(rows.sparkSession, emptied):
            files.write_table(rows.sparkSession.createDataFrame([], rows.drop(column).schema), emptied)


def archived_detections(spark: SparkSession, paths: LayerPaths, locations: DataFrame) -> DataFrame:
    """Serving rows of archived detections that no valid message carries."""
    carried = read_layer(spark, paths.processed, ["detection_oid"])
    rows = read_layer(spark, paths.archive, ARCHIVE_COLUMNS).join(carried, "detection_oid", "left_anti")
    unsent = {c: F.lit(None).cast(_TYPES[c]) for c in ("message_id", "publish_time")}
    return name_locations(msg.with_event_time(rows).withColumns(unsent), locations).select(*SERVING_COLUMNS)


def serve_dates(
    spark: SparkSession, paths: LayerPaths, locations: DataFrame, dates: DataFrame, archived: DataFrame | None = None
) -> None:
    """Write the serving layer's event ``dates`` anew from the processed rows and the archive.

    ``archived`` may hold the rows of ``archived_detections`` if they are known already.
    """
    processed = read_layer(spark, paths.processed, PROCESSED_COLUMNS)
    rows = serving_layer(of_dates(processed, dates, "event_date"))
    if archived is None and workspace.path_exists(spark, paths.archive):
        archived = archived_detections(spark, paths, locations)
    if archived is not None:
        rows = rows.unionByName(of_dates(archived, dates, "event_date"))
    replace_dates(rows, paths.serving, "event_date", dates, write_serving)


# --- jobs -------------------------------------------------------------------------------------


def stage(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written and read back: computed once, and of a known size when joined."""
    files.write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _first_struct(*last: F.Column) -> F.Column:
    return nulls_last_struct(MESSAGE_FIRST_DELIVERY_ORDER, last)


def land_raw(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Build and write the raw layer. Flagging reads the rows twice, so they are parsed into a staging
    table first."""
    staging = workspace.new_folder(spark, "parsed")
    parsed = msg.parse_messages(messages.select(*msg.MESSAGE_COLUMNS, "payload")).drop("reason")
    rows = stage(marks.number_rows(parsed), f"{staging}/rows")
    first = F.min(_first_struct(F.col(marks.ROW)))[marks.ROW].alias(marks.ROW)
    firsts = marks.write_marks(rows.where("is_valid").groupBy("detection_oid").agg(first), f"{staging}/firsts")
    write_raw(flagged_raw(rows, firsts), path)
    workspace.remove_own_folder(spark, staging)


def refresh_layers(
    spark: SparkSession, messages: DataFrame, locations: DataFrame, paths: LayerPaths
) -> DataFrame:
    """Build all three layers from ``messages``; returns the serving layer read back."""
    land_raw(spark, messages, paths.raw)
    raw = read_layer(spark, paths.raw, RAW_COLUMNS)
    write_processed(processed_layer(raw, locations), paths.processed)
    serving = serving_layer(read_layer(spark, paths.processed, PROCESSED_COLUMNS))
    if workspace.path_exists(spark, paths.archive):
        serving = serving.unionByName(archived_detections(spark, paths, locations))
    write_serving(serving, paths.serving)
    return read_layer(spark, paths.serving, SERVING_COLUMNS)


def _in_event_dates(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose event date lies in [start, end]; also a range on the epoch column, which the
    Parquet reader can use to skip row groups."""
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date")
    return df.where(
        (F.col("timestamp_detected") >= date_to_epoch(lo))
        & (F.col("timestamp_detected") < date_to_epoch(F.date_add(hi, 1)))
    )


def incomplete_dates(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Event dates with processed rows that the raw layer no longer holds."""
    lost = processed.join(raw.select(*_DELIVERY), _DELIVERY, "left_anti")
    return lost.select("event_date").distinct()


def replay_raw(
    spark: SparkSession,
    paths: LayerPaths,
    locations: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Rebuild processed and serving for event dates ``start``..``end`` (both included) from raw.

    Only raw rows in the range are read; their duplicate flags are kept. Other dates are not
    touched, nor are dates that have lost raw rows: what they hold could not be rebuilt. Returns
    the whole serving layer afterwards.
    """
    if end < start:
        raise ValueError(f"empty date range {start}..{end}")
    raw = read_layer(spark, paths.raw, RAW_COLUMNS)
    rows = _in_event_dates(raw.where(F.col("is_valid")), start, end)
    in_range = F.col("event_date").between(F.lit(start), F.lit(end))
    current = read_layer(spark, paths.processed, PROCESSED_COLUMNS).where(in_range)
    staging = workspace.new_folder(spark, "replay")
    incomplete = stage(incomplete_dates(rows, current), f"{staging}/incomplete")
    held = rows.select(utc_date_of_epoch("timestamp_detected").alias("event_date")).distinct()
    dates = stage(held.join(incomplete, "event_date", "left_anti").withColumnRenamed("event_date", "__sl_date"), f"{staging}/dates")
    write_processed(of_dates(processed_layer(rows, locations), dates, "event_date"), paths.processed)
    serve_dates(spark, paths, locations, dates)
    workspace.remove_own_folder(spark, staging)
    return read_layer(spark, paths.serving, SERVING_COLUMNS)


def _mark_superseded(rows: DataFrame, superseded: DataFrame) -> DataFrame:
    """``rows`` with those flagged as duplicates that are no longer a first delivery."""
    marks = superseded.select(*_DELIVERY, F.lit(True).alias("__sl_superseded"))
    flag = F.col("is_duplicate") | F.coalesce("__sl_superseded", F.lit(False))
    return rows.join(marks, _DELIVERY, "left").withColumn("is_duplicate", flag).select(*rows.columns)


def append_increment(
    spark: SparkSession, increment: DataFrame, locations: DataFrame, paths: LayerPaths
) -> DataFrame:
    """Upsert a new delivery of messages into existing layers; returns the serving layer.

    Deliveries already known (same message id and delivery attempt) are skipped, so applying an
    increment twice changes nothing. New rows are compared with the first deliveries in the
    processed layer, which outlive the raw ones. Where a new row precedes a known first delivery,
    that one becomes a duplicate in every layer. Processed and serving are rewritten for the event
    dates that change only, from the processed rows of these dates and the new ones.

    Every step derives from what the layers hold, so an increment that failed half-way is
    completed by applying it again.
    """
    parsed = msg.parse_messages(increment.select(*msg.MESSAGE_COLUMNS, "payload"))
    return append_parsed(spark, parsed, locations, paths)


def append_parsed(spark: SparkSession, parsed: DataFrame, locations: DataFrame, paths: LayerPaths) -> DataFrame:
    """``append_increment`` for messages that have been parsed already.

    Rows are compared by their ids and times only; payloads are read where the layers are written.
    """
    staging = workspace.new_folder(spark, "increment")
    raw = read_layer(spark, paths.raw, RAW_COLUMNS)
    processed = read_layer(spark, paths.processed, PROCESSED_COLUMNS)
    delivered = stage(marks.number_rows(parsed.drop("reason")), f"{staging}/parsed")
    compared = [*msg.MESSAGE_COLUMNS, "detection_oid", "timestamp_detected"]

    ids = delivered.where(F.col("is_valid")).select("detection_oid").distinct()
    known = processed.where(~F.col("is_duplicate")).select(*compared, "event_date")
    firsts = stage(known.join(ids, "detection_oid", "left_semi"), f"{staging}/firsts")
    narrow = delivered.select(marks.ROW, *compared, "is_valid")
    fresh = stage(narrow.join(processed.select(*_DELIVERY), _DELIVERY, "left_anti"), f"{staging}/fresh")

    # Per detection, its first delivery among the known and the new rows, and the known ones it takes over from.
    row, delivery = F.col(marks.ROW), F.struct(*compared)
    both = fresh.where("is_valid").drop("is_valid").unionByName(firsts.drop("event_date"), allowMissingColumns=True)
    judged = both.groupBy("detection_oid").agg(
        F.min(_first_struct(row.isNull().alias("known"), row)).alias("first"),
        F.collect_list(F.when(row.isNull(), delivery)).alias("held"),
    )
    other = lambda h: ~F.col("first.known") | ~F.struct(*[h[c] for c in _DELIVERY]).eqNullSafe(F.struct(*[F.col(f"first.{c}") for c in _DELIVERY]))
    moved = judged.select(F.col(f"first.{marks.ROW}").alias(marks.ROW), F.filter("held", other).alias("held"))
    moved = stage(moved.where(F.col(marks.ROW).isNotNull() | (F.size("held") > 0)), f"{staging}/moved")
    superseded = moved.select(F.inline("held")).withColumn("ingest_date", msg.ingest_date())
    superseded = stage(superseded, f"{staging}/superseded")

    served = read_layer(spark, paths.serving, SERVING_COLUMNS).join(ids, "detection_oid", "left_semi")
    shown = ["event_date", "detection_oid", "message_id", "publish_time"]
    unserved = differing_dates(firsts.select(*shown), served.select(*shown))  # left by a failed run
    changed = fresh.where("is_valid").select("timestamp_detected").union(superseded.select("timestamp_detected"))
    dates = changed.select(utc_date_of_epoch("timestamp_detected").alias("__sl_date")).union(unserved)
    touched = stage(dates.distinct(), f"{staging}/dates")

    # A delivery that was rejected once may come back mended, as a valid row beside the first.
    kind = [*_DELIVERY, "is_valid"]
    unlanded = marks.write_marks(fresh.join(raw.select(*kind), kind, "left_anti"), f"{staging}/unlanded")
    taken = marks.write_marks(moved.where(F.col(marks.ROW).isNotNull()), f"{staging}/taken")
    added = marks.write_marks(fresh, f"{staging}/added")

    def new(rows: DataFrame) -> DataFrame:
        return flagged_raw(marks.flag_marked(delivered, rows, "__sl_new").where("__sl_new"), taken)

    reflagged = of_dates(raw, superseded.select(F.col("ingest_date").alias("__sl_date")).distinct(), "ingest_date")
    write_raw(_mark_superseded(reflagged, superseded), paths.raw)
    write_raw(new(unlanded), paths.raw, mode="append")

    kept = _mark_superseded(of_dates(processed, touched, "event_date"), superseded)
    write_processed(kept.unionByName(processed_layer(new(added), locations)), paths.processed)
    serve_dates(spark, paths, locations, touched)
    workspace.remove_own_folder(spark, staging)
    return read_layer(spark, paths.serving, SERVING_COLUMNS)


def _rename_layer(
    spark: SparkSession, path: str, columns: list[str], locations: DataFrame, write: Callable[[DataFrame, str], None]
) -> DataFrame:
    """Give one layer the names of ``locations``; returns what changed per id, date and old name."""
    rows = read_layer(spark, path, columns)
    held = rows.groupBy(_LOCATION, "event_date", F.col(LOCATION_NAME).alias("old_name")).agg(F.count(F.lit(1)).alias("detections"))
    renamed = name_locations(held, locations, out="new_name").where(~F.col("old_name").eqNullSafe(F.col("new_name")))
    staging = workspace.new_folder(spark, "renamed")
    files.write_table(renamed, f"{staging}/report")
    report = spark.read.schema(renamed.schema).parquet(f"{staging}/report")
    dates = [r[0] for r in report.select("event_date").distinct().collect()]  # partitions of the layer
    if dates:
        touched = F.col("event_date").isin([d for d in dates if d]) | (F.lit(None in dates) & F.col("event_date").isNull())
        files.write_table(name_locations(rows.where(touched).drop(LOCATION_NAME), locations).select(*columns), f"{staging}/rows")
        write(read_layer(spark, f"{staging}/rows", columns), path)
        workspace.remove_own_folder(spark, f"{staging}/rows")
    return report


def refresh_location_names(spark: SparkSession, locations: DataFrame, paths: LayerPaths) -> DataFrame:
    """Bring a new version of the location names into the processed and serving layers.

    Each layer's names are compared with the new ones per location and date, so no earlier version
    of ``locations`` is needed, and only dates that hold a changed name are rewritten. Applying the
    same version again, also after a run that failed half-way, changes only what is still behind.

    Returns, per location id and event date of the serving layer, the old and the new name and the
    number of detections that changed theirs.
    """
    _rename_layer(spark, paths.processed, PROCESSED_COLUMNS, locations, write_processed)
    report = _rename_layer(spark, paths.serving, SERVING_COLUMNS, locations, write_serving)
    return report.select(_LOCATION, "event_date", "old_name", "new_name", "detections")


def rows_per_date(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Valid rows that each layer holds per event date, and whether raw still has all of them."""
    raw = read_layer(spark, paths.raw, RAW_COLUMNS).where(F.col("is_valid"))
    dates = {
        "raw_rows": raw.select(utc_date_of_epoch("timestamp_detected").alias("event_date")),
        "processed_rows": read_layer(spark, paths.processed, PROCESSED_COLUMNS).select("event_date"),
        "serving_rows": read_layer(spark, paths.serving, SERVING_COLUMNS).select("event_date"),
    }
    counts = [
        rows.groupBy("event_date").agg(*[(F.count(F.lit(1)) if n == name else F.lit(0)).alias(n) for n in dates])
        for name, rows in dates.items()
    ]
    both = counts[0].union(counts[1]).union(counts[2])
    total = both.groupBy("event_date").agg(*[F.sum(n).alias(n) for n in dates])
    return total.withColumn("replayable", F.col("raw_rows") == F.col("processed_rows"))


# --- retention --------------------------------------------------------------------------------


def tier_of(age_days: F.Column, hot_days: int, cold_days: int | None) -> F.Column:
    """'hot' below ``hot_days``, 'cold' below ``cold_days`` (if any), else 'expired'."""
    tier = F.when(age_days < hot_days, F.lit("hot"))
    if cold_days is not None:
        tier = tier.when(age_days < cold_days, F.lit("cold"))
    return tier.otherwise(F.lit("expired"))


def partition_tiers(
    spark: SparkSession,
    paths: LayerPaths,
    as_of: dt.date,
    raw_hot_days: int = 7,
    processed_hot_days: int = 30,
    processed_cold_days: int = 365,
) -> DataFrame:
    """One row per (layer, partition date) holding rows: layer, partition_date, tier, rows."""
    ref = F.lit(as_of).cast("date")
    raw = (
        spark.read.parquet(paths.raw)
        .groupBy(F.col("ingest_date").alias("partition_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("layer", F.lit("raw"))
        .withColumn("tier", tier_of(F.datediff(ref, "partition_date"), raw_hot_days, None))
    )
    processed = (
        spark.read.parquet(paths.processed)
        .groupBy(F.col("event_date").alias("partition_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("layer", F.lit("processed"))
        .withColumn(
            "tier",
            tier_of(F.datediff(ref, "partition_date"), processed_hot_days, processed_cold_days),
        )
    )
    return raw.unionByName(processed).select("layer", "partition_date", "tier", "rows")


def route_tiers(spark: SparkSession, paths: LayerPaths, tiers: DataFrame, tiers_root: str) -> None:
    """Copy hot and cold partitions of each layer to ``<tiers_root>/<layer>/<tier>``."""
    layers = {"raw": (paths.raw, "ingest_date"), "processed": (paths.processed, "event_date")}
    for layer, (path, date_col) in layers.items():
        kept = tiers.where((F.col("layer") == layer) & (F.col("tier") != "expired")).select(
            F.col("partition_date").alias("__sl_date"), "tier"
        )
        rows = spark.read.parquet(path)
        # One row per partition date of the layer: small and bounded by its retention span.
        routed = rows.join(F.broadcast(kept), rows[date_col] == kept["__sl_date"]).drop("__sl_date")
        for tier in ("hot", "cold"):
            files.write_table(
                routed.where(F.col("tier") == tier).drop("tier"),
                f"{tiers_root}/{layer}/{tier}",
                partition_by=[date_col],
            )


def expired_partitions(tiers: DataFrame) -> list[tuple[str, dt.date]]:
    """(layer, date) of every expired partition; one row per partition, a few hundred at most."""
    return [
        (r["layer"], r["partition_date"])
        for r in tiers.where(F.col("tier") == "expired").select("layer", "partition_date").collect()
    ]


def drop_own_partitions(
    spark: SparkSession, paths: LayerPaths, expired: list[tuple[str, dt.date]]
) -> None:
    """Remove expired partition folders from layers that the calling job built in this run."""
    columns = {"raw": (paths.raw, "ingest_date"), "processed": (paths.processed, "event_date")}
    for layer, day in expired:
        path, col = columns[layer]
        workspace.remove_own_folder(spark, f"{path}/{col}={day.isoformat()}")

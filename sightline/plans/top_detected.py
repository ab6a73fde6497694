"""The top-items-by-location job and its variants.

Read detections and locations, deduplicate the detections on ``detection_oid``, count items per
location, rank them, keep the best ``top_x``, and only then attach location names, so ids that
share a name keep separate rankings. The output is conformed to its declared NOT NULL schema,
staged, and published to the output folder only when the whole result was computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sightline import schemas
from sightline.functions.timecols import utc_date_of_epoch
from sightline.operators import dedup, lookup, quality, ranking, schema, skew
from sightline.sources import files, workspace

LOCATION_ID = "geographical_location_oid"
LOCATION_NAME = "geographical_location"
ITEM = "item_name"
DEDUP_KEYS = ["detection_oid"]


def load_detections(
    spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """Detections in their declared schema, columns matched by name."""
    return files.read_declared(spark, path, schemas.DETECTIONS, fmt, multi_line)


def load_locations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Locations in their declared schema, columns matched by name."""
    return files.read_declared(spark, path, schemas.LOCATIONS, fmt)


def detection_survivors(detections: DataFrame) -> DataFrame:
    """One surviving row per ``detection_oid`` (NULL ids form one key)."""
    return dedup.keep_unique(detections, DEDUP_KEYS, schemas.DETECTION_SURVIVOR_ORDER)


def name_locations(
    df: DataFrame, locations: DataFrame, key: str = LOCATION_ID, out: str = LOCATION_NAME
) -> DataFrame:
    """Add the location name of each row's id: 'Unknown' when absent, NULL when only NULL names."""
    names = lookup.unique_lookup(locations, LOCATION_ID, LOCATION_NAME)
    return lookup.lookup_join(df, names, key, LOCATION_NAME, out=out, lookup_key=LOCATION_ID)


def ranked_by_location(
    detections: DataFrame,
    locations: DataFrame,
    group: Sequence[str] = (LOCATION_ID,),
    top_x: int | None = ranking.DEFAULT_TOP_X,
) -> DataFrame:
    """Top items per group with the location name attached after ranking."""
    top = ranking.top_items(
        detections, list(group), ITEM, DEDUP_KEYS, top_x, schemas.DETECTION_SURVIVOR_ORDER
    )
    return name_locations(top, locations)


def top_detected_by_geo(
    detections: DataFrame, locations: DataFrame, top_x: int | None = ranking.DEFAULT_TOP_X
) -> DataFrame:
    """(geographical_location, item_rank, item_name), conformed to the NOT NULL output schema."""
    named = ranked_by_location(detections, locations, top_x=top_x)
    return schema.conform_schema(named, schemas.TOP_ITEMS_OUTPUT)


def top_detected_by_geo_skewed(
    detections: DataFrame,
    locations: DataFrame,
    top_x: int | None = ranking.DEFAULT_TOP_X,
    sample_fraction: float = skew.DEFAULT_SAMPLE_FRACTION,
    skew_threshold: float = skew.DEFAULT_THRESHOLD,
    salt_factor: int = skew.DEFAULT_SALT_FACTOR,
    seed: int = skew.DEFAULT_SEED,
) -> DataFrame:
    """The same rows as ``top_detected_by_geo``, with hot location ids counted in salted parts.

    Deduplication happens once, before hot ids are looked for on a sample of the survivors.
    """
    ranking.check_top_x(top_x)
    survivors = detection_survivors(detections)
    hot = sampled_hot_locations(survivors, sample_fraction, skew_threshold, seed)
    top = skew.top_items_skew_aware(
        survivors,
        [LOCATION_ID],
        ITEM,
        top_x=top_x,
        salt_factor=salt_factor,
        hot=hot,
    )
    return schema.conform_schema(name_locations(top, locations), schemas.TOP_ITEMS_OUTPUT)


def sampled_hot_locations(
    survivors: DataFrame,
    fraction: float = skew.DEFAULT_SAMPLE_FRACTION,
    threshold: float = skew.DEFAULT_THRESHOLD,
    seed: int = skew.DEFAULT_SEED,
) -> DataFrame:
    """Hot location ids from a sample of deduplicated detections, chosen by detection id."""
    return skew.hot_keys(survivors, [LOCATION_ID], fraction, threshold, seed, identity=DEDUP_KEYS)


def top_detected_by_geo_daily(
    detections: DataFrame, locations: DataFrame, top_x: int | None = ranking.DEFAULT_TOP_X
) -> DataFrame:
    """Top items per (location, UTC event date), with names attached after ranking."""
    dated = detections.withColumn("event_date", utc_date_of_epoch("timestamp_detected"))
    survivors = detection_survivors(dated)
    top = ranking.top_items(survivors, [LOCATION_ID, "event_date"], ITEM, [], top_x)
    named = name_locations(top, locations)
    return named.select(LOCATION_NAME, "event_date", ranking.RANK, ITEM)


def publish(
    spark: SparkSession,
    result: DataFrame,
    output_path: str,
    fmt: str = "parquet",
    mode: str | None = None,
) -> DataFrame:
    """Compute ``result`` into a staging folder, then write it to ``output_path``.

    A failure while computing (a NULL in a NOT NULL column) leaves the output folder untouched.
    Returns the published table read back.
    """
    files.check_format(fmt)
    files.check_mode(mode)
    staging = workspace.new_folder(spark, "staging")
    result.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    files.write_table(staged, output_path, fmt, mode)
    workspace.remove_own_folder(spark, staging)
    return files.read_table(spark, output_path, fmt).select(*result.columns)


def publish_checked(
    spark: SparkSession,
    detections: DataFrame,
    locations: DataFrame,
    output_path: str,
    max_duplicate_rate: float = 0.05,
) -> list[quality.CheckResult]:
    """Rank, and replace what ``output_path`` holds only when input and output pass every check.

    ``detections`` comes as it was delivered, before any cast. When a check on it fails, nothing is
    computed. The ranking is staged with whatever NULLs it has and checked there, so a refused run
    leaves the last good result published. Returns the checks that ran.
    """
    results = quality.input_checks(detections, schemas.DETECTIONS, DEDUP_KEYS, max_duplicate_rate)
    if not all(r.passed for r in results):
        return results
    staging = workspace.new_folder(spark, "checked")
    ranked = ranked_by_location(files.cast_by_name(detections, schemas.DETECTIONS), locations)
    files.write_table(ranked.select(LOCATION_ID, LOCATION_NAME, ranking.RANK, ITEM), staging)
    staged = spark.read.parquet(staging)
    results += quality.output_checks(staged, [LOCATION_ID], ranking.RANK, ranking.DEFAULT_TOP_X)
    if all(r.passed for r in results):
        files.write_table(schema.conform_schema(staged, schemas.TOP_ITEMS_OUTPUT), output_path)
    workspace.remove_own_folder(spark, staging)
    return results


def run_top_detected_by_geo(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output_path: str,
    detections_format: str = "parquet",
    output_format: str = "parquet",
    mode: str | None = None,
    top_x: int | None = ranking.DEFAULT_TOP_X,
    skew_aware: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read, rank, name and write; returns the written output read back.

    Turn ``multi_line`` off for large CSV files of detections without line breaks in their text.
    """
    files.check_format(detections_format)
    files.check_format(output_format)
    files.check_mode(mode)
    ranking.check_top_x(top_x)
    detections = load_detections(spark, detections_path, detections_format, multi_line)
    locations = load_locations(spark, locations_path)
    if skew_aware:
        result = top_detected_by_geo_skewed(detections, locations, top_x)
    else:
        result = top_detected_by_geo(detections, locations, top_x)
    return publish(spark, result, output_path, output_format, mode)

"""Batch jobs over the ``detections`` and ``locations`` tables.

Every function takes ``(spark, tables_dir)``, reads ``<tables_dir>/detections.parquet`` and
``<tables_dir>/locations.parquet`` and returns the job's result as a DataFrame. Jobs that write
files write into new folders under the session's work folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sightline import schemas
from sightline.functions.timecols import utc_date_of_epoch, utc_hour_start_of_epoch
from sightline.operators import cameras, dedup, intake, lookup, names, quality, ranking, schema, skew
from sightline.plans import top_detected as td
from sightline.sources import files, workspace

ORDER = schemas.DETECTION_SURVIVOR_ORDER
KEYS = td.DEDUP_KEYS
LOC = td.LOCATION_ID
NAME = td.LOCATION_NAME
ITEM = td.ITEM
DUPLICATE_LIMIT = 0.05


def detections_path(tables_dir: str) -> str:
    return f"{tables_dir}/detections.parquet"


def locations_path(tables_dir: str) -> str:
    return f"{tables_dir}/locations.parquet"


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return td.load_detections(spark, detections_path(tables_dir))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return td.load_locations(spark, locations_path(tables_dir))


def survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return td.detection_survivors(detections(spark, tables_dir))


# --- scans and sinks ------------------------------------------------------------------------


def scan_detections_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detections file in its declared schema, columns matched by name, every row kept."""
    return files.read_declared(spark, detections_path(tables_dir), schemas.DETECTIONS, "PARQUET")


def _flagship_to(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    out = workspace.new_folder(spark, f"top_detected_by_geo_{fmt}")
    return td.run_top_detected_by_geo(
        spark, detections_path(tables_dir), locations_path(tables_dir), out, output_format=fmt
    )


def top_detected_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most detected items per location, each detection counted once, named, as Parquet."""
    return _flagship_to(spark, tables_dir, "parquet")


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship output written as Parquet with its declared schema, read back."""
    return _flagship_to(spark, tables_dir, "parquet")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship output written as CSV with a header, read back as text."""
    return _flagship_to(spark, tables_dir, "csv")


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship output written as JSON Lines, read back with an inferred schema."""
    return _flagship_to(spark, tables_dir, "json")


def sink_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save modes on one output folder: default (overwrite), overwrite, append, ignore, error.

    The 'error' write must fail because the folder exists; the folder then holds the flagship rows
    exactly twice.
    """
    staged = workspace.new_folder(spark, "flagship")
    rows = td.run_top_detected_by_geo(
        spark, detections_path(tables_dir), locations_path(tables_dir), staged
    )
    out = workspace.new_folder(spark, "save_modes")
    files.write_table(rows, out)
    for mode in ("overwrite", "append", "ignore"):
        files.write_table(rows, out, mode=mode)
    try:
        files.write_table(rows, out, mode="error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("a write in 'error' mode succeeded on an existing folder")
    return files.read_table(spark, out)


def schema_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per declared NOT NULL detections column, before a conform step would reject them."""
    raw = files.read_table(spark, detections_path(tables_dir))
    return schema.null_check(files.cast_by_name(raw, schemas.DETECTIONS), schemas.DETECTIONS)


# --- deduplication --------------------------------------------------------------------------


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection row with ``is_unique`` marking one survivor per detection_oid."""
    return dedup.flag_duplicates(detections(spark, tables_dir), KEYS, ORDER)


def flag_all_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dedup turned off (empty key list): every row marked unique."""
    return dedup.flag_duplicates(detections(spark, tables_dir), [], ORDER)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection ids delivered more than once, with record and duplicate counts."""
    return dedup.duplicate_report(detections(spark, tables_dir), KEYS)


def keep_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One surviving row per detection_oid."""
    return survivors(spark, tables_dir)


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection ids whose copies disagree on location, camera or item, with the kept copy."""
    return dedup.conflicting_duplicates(
        detections(spark, tables_dir),
        KEYS,
        [LOC, "video_camera_oid", ITEM],
        ORDER,
        {ITEM: "kept_item_name", LOC: "kept_location_oid"},
    )


def duplicate_report_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location id of the rows: rows, duplicate rows and their share."""
    return dedup.duplicates_by_group(detections(spark, tables_dir), KEYS, ORDER, {LOC: F.col(LOC)})


def duplicate_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of duplicate rows per UTC hour of event time, marked above 5%."""
    return dedup.duplicates_by_group(
        detections(spark, tables_dir),
        KEYS,
        ORDER,
        {"period_start": utc_hour_start_of_epoch("timestamp_detected")},
        DUPLICATE_LIMIT,
    )


def duplicate_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of duplicate rows per UTC day of event time, marked above 5%."""
    return dedup.duplicates_by_group(
        detections(spark, tables_dir),
        KEYS,
        ORDER,
        {"period_date": utc_date_of_epoch("timestamp_detected")},
        DUPLICATE_LIMIT,
    )


# --- counting and ranking -------------------------------------------------------------------


def count_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving detections per (location id, item)."""
    return ranking.count_items(survivors(spark, tables_dir), [LOC], ITEM)


def rank_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of each location ranked by surviving count, no cut."""
    counts = ranking.count_items(survivors(spark, tables_dir), [LOC], ITEM)
    return ranking.rank_items(counts, [LOC], ITEM).select(LOC, ranking.RANK, ITEM, ranking.COUNT)


def top_x_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best-ranked items of each location id, with counts."""
    return ranking.top_items(
        detections(spark, tables_dir), [LOC], ITEM, KEYS, 10, ORDER, keep_count=True
    )


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking operator with its standard parameters; no names."""
    return ranking.top_items(detections(spark, tables_dir), [LOC], ITEM, KEYS, 10, ORDER)


def top_items_per_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most detected items per camera, each detection counted once."""
    return ranking.top_items(
        detections(spark, tables_dir), ["video_camera_oid"], ITEM, KEYS, 10, ORDER
    )


def top_items_by_camera_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most detected items per camera and UTC day, to spot cameras whose mix of items shifts."""
    dated = survivors(spark, tables_dir).withColumn("event_date", utc_date_of_epoch("timestamp_detected"))
    return ranking.top_items(dated, ["video_camera_oid", "event_date"], ITEM, [], 10, keep_count=True)


def top_items_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking operator with dedup off: every delivered row counts."""
    return ranking.top_items(detections(spark, tables_dir), [LOC], ITEM, [], 10, keep_count=True)


def top_detected_by_geo_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 items per location and UTC day, named after ranking."""
    return td.top_detected_by_geo_daily(detections(spark, tables_dir), locations(spark, tables_dir))


def top_detected_by_geo_skewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship job with hot-location salting; the same rows as the flagship."""
    out = workspace.new_folder(spark, "top_detected_by_geo_skewed")
    return td.run_top_detected_by_geo(
        spark, detections_path(tables_dir), locations_path(tables_dir), out, skew_aware=True
    )


# --- lookups --------------------------------------------------------------------------------


def unique_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per location id: the greatest non-NULL name."""
    return lookup.unique_lookup(locations(spark, tables_dir), LOC, NAME)


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection row with its location name; 'Unknown' for ids absent from locations."""
    return td.name_locations(detections(spark, tables_dir), locations(spark, tables_dir))


def unmatched_location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids of detections absent from locations, with their volume."""
    unmatched = lookup.unmatched_keys(detections(spark, tables_dir), locations(spark, tables_dir), LOC)
    return unmatched.groupBy(LOC).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("detection_oid").alias("detections"),
        F.count_distinct("video_camera_oid").alias("cameras"),
    )


def location_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids held by two or more locations rows, with the name the lookup uses."""
    return lookup.key_conflicts(locations(spark, tables_dir), LOC, NAME)


def location_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several location ids, with each id's surviving detections."""
    return names.shared_names(
        detections(spark, tables_dir), survivors(spark, tables_dir), locations(spark, tables_dir), LOC, NAME
    )


def item_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names that differ only by case or spaces, before any normalisation is decided."""
    return names.label_variants(detections(spark, tables_dir), survivors(spark, tables_dir), ITEM)


# --- skew -----------------------------------------------------------------------------------


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 10% Bernoulli sample of the detection rows.

    Each row is identified by its file and position, so copies are sampled independently and the
    same seed keeps the same rows however the file is split.
    """
    raw = files.with_source_position(files.read_table(spark, detections_path(tables_dir)))
    typed = raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.DETECTIONS.fields],
        "__sl_pos",
    )
    sampled = skew.sample_rows(typed, skew.DEFAULT_SAMPLE_FRACTION, skew.DEFAULT_SEED, ["__sl_pos"])
    return sampled.drop("__sl_pos")


def key_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving detections per location id over the whole input."""
    return skew.key_frequencies(survivors(spark, tables_dir), [LOC])


def median_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of location ids and the upper median of their survivor counts."""
    return skew.median_key_count(skew.key_frequencies(survivors(spark, tables_dir), [LOC]))


def _hot_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skew.detect_skewed_keys(skew.key_frequencies(survivors(spark, tables_dir), [LOC]))


def detect_skewed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids above 3 times the upper median of survivor counts, over the whole input."""
    return _hot_full(spark, tables_dir).select(LOC, "n", "median_count")


def detect_skewed_keys_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot location ids found on a 10% sample of the survivors."""
    return td.sampled_hot_locations(survivors(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    surv = survivors(spark, tables_dir)
    hot = _hot_full(spark, tables_dir).select(LOC)
    return skew.split_by_skew(surv, hot, [LOC])


def split_by_skew_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors of hot location ids."""
    return _split(spark, tables_dir)[0]


def split_by_skew_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors of all other location ids."""
    return _split(spark, tables_dir)[1]


def salted_partial_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial counts of hot-location survivors per item over 10 salts."""
    hot_rows = _split(spark, tables_dir)[0]
    return skew.salted_partial_count(hot_rows, [LOC], ITEM)


def desalted_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted partial counts summed back per hot location and item."""
    hot_rows = _split(spark, tables_dir)[0]
    return skew.desalted_count(skew.salted_partial_count(hot_rows, [LOC], ITEM), [LOC], ITEM)


def top_items_skew_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking operator with hot-key salting; the same rows as ``top_items``."""
    rows = survivors(spark, tables_dir)
    return skew.top_items_skew_aware(rows, [LOC], ITEM, hot=td.sampled_hot_locations(rows))


def hot_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot locations by name with survivor count, share of all survivors and ratio to the median."""
    freqs = skew.key_frequencies(survivors(spark, tables_dir), [LOC])
    total = freqs.agg(F.sum("n").alias("total")).select("total").scalar()
    hot = skew.detect_skewed_keys(freqs)
    named = td.name_locations(hot, locations(spark, tables_dir))
    return named.select(
        LOC,
        NAME,
        "n",
        (F.col("n") / total).cast("double").alias("share"),
        (F.col("n") / F.col("median_count")).cast("double").alias("ratio"),
    )


# --- quality gate ---------------------------------------------------------------------------


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the detections, run the flagship into staging, check its output, then publish.

    Returns one row per check run; nothing is staged when an input check fails, and nothing is
    published unless every check passes.
    """
    raw = files.read_table(spark, detections_path(tables_dir))
    published = workspace.new_folder(spark, "quality_gate_published")
    results = td.publish_checked(spark, raw, locations(spark, tables_dir), published, DUPLICATE_LIMIT)
    return quality.results_frame(spark, results)


# --- intake and camera health -----------------------------------------------------------------


def detections_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set rows aside that the ranking job could not take, each with its reason; accept the others.

    Both parts are written to tables of their own. Returns the rows set aside.
    """
    out = workspace.new_folder(spark, "detections_intake")
    return intake.take_in(detections(spark, tables_dir), locations(spark, tables_dir), f"{out}/accepted", f"{out}/quarantined")


def camera_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, its longest gap between detections and its silence up to the newest detection."""
    return cameras.outages(survivors(spark, tables_dir))


def camera_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and active day, how far its mix of items moved since its last active day."""
    return cameras.mix_shift(survivors(spark, tables_dir))

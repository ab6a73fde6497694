"""Camera health from deduplicated detections: silences, and shifts in what a camera reports.

One busy camera may send a large share of all detections. Both reports therefore count first, which
combines within each task, and order only what is left: at most one row per second of a camera's day,
then one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.timecols import SECONDS_PER_DAY, utc_date_of_epoch

CAMERA = "video_camera_oid"
TIME = "timestamp_detected"
ITEM = "item_name"


def outages(survivors: DataFrame) -> DataFrame:
    """Per camera: ``detections``, ``first_seen``, ``last_seen``, ``longest_gap_seconds`` between two
    detections that follow each other, ``gap_start`` (of equal gaps the earliest) and
    ``silent_seconds`` from its last detection to the newest one of any camera.

    Times are epoch seconds. A camera seen at a single time has NULL as its gap. Rows without a
    camera only count for the newest detection.
    """
    day = F.floor(F.col(TIME) / SECONDS_PER_DAY).alias("day")
    seconds = survivors.where(F.col(TIME).isNotNull()).groupBy(CAMERA, day, TIME).agg(F.count(F.lit(1)).alias("n"))
    # the greatest gap, and the earliest of equal ones
    gap = lambda before, after: F.when(before.isNotNull() & (after > before), F.struct((after - before).alias("gap"), (-before).alias("minus_start")))
    within = F.lag(TIME).over(Window.partitionBy(CAMERA, "day").orderBy(TIME))
    days = (
        seconds.withColumn("gap", gap(within, F.col(TIME)))
        .groupBy(CAMERA, "day")
        .agg(F.sum("n").alias("n"), F.min(TIME).alias("first"), F.max(TIME).alias("last"), F.max("gap").alias("gap"))
    )
    overnight = F.lag("last").over(Window.partitionBy(CAMERA).orderBy("day"))
    total = (
        days.withColumn("overnight", gap(overnight, F.col("first")))
        .groupBy(CAMERA)
        .agg(
            F.sum("n").alias("detections"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.max(F.greatest("gap", "overnight")).alias("gap"),
        )
    )
    newest = survivors.agg(F.max(TIME)).scalar()
    return total.where(F.col(CAMERA).isNotNull()).select(
        CAMERA,
        "detections",
        "first_seen",
        "last_seen",
        F.col("gap.gap").alias("longest_gap_seconds"),
        (-F.col("gap.minus_start")).alias("gap_start"),
        (newest - F.col("last_seen")).alias("silent_seconds"),
    )


def mix_shift(survivors: DataFrame) -> DataFrame:
    """Per camera and active day except its first: ``previous_date``, the detections of both days and
    ``shift``, half the sum of the absolute differences between the items' shares of each day.

    A shift of 0 means equal shares, 1 means no common item. A NULL camera is a camera and a NULL
    item an item. Times outside the calendar belong to no day.
    """
    dated = survivors.withColumn("event_date", utc_date_of_epoch(TIME)).where(F.col("event_date").isNotNull())
    items = dated.groupBy(CAMERA, "event_date", ITEM).agg(F.count(F.lit(1)).alias("n"))
    days = items.groupBy(CAMERA, "event_date").agg(F.sum("n").alias("total"))
    order = Window.partitionBy(CAMERA).orderBy("event_date")
    steps = days.select(
        F.col(CAMERA).alias("camera"),
        "event_date",
        F.lag("event_date").over(order).alias("previous_date"),
        F.col("total").alias("detections"),
        F.lag("total").over(order).alias("previous_detections"),
    ).where(F.col("previous_date").isNotNull())

    def counts(day: str, now: str, before: str) -> DataFrame:
        """Item counts of one of each step's two days, the other day's being 0."""
        known = items.select(F.col(CAMERA).alias("of"), F.col("event_date").alias("on"), ITEM, "n")
        same = steps["camera"].eqNullSafe(known["of"]) & (steps[day] == known["on"])
        return steps.join(known, same).select(*steps.columns, ITEM, F.expr(now).alias("now"), F.expr(before).alias("before"))

    both = counts("event_date", "n", "0L").unionByName(counts("previous_date", "0L", "n"))
    per_item = both.groupBy(*steps.columns, ITEM).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    # whole numbers up to the last division, so the order of the sum does not matter
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    apart = F.abs(wide("now") * wide("previous_detections") - wide("before") * wide("detections"))
    shifts = per_item.groupBy(*steps.columns).agg(F.sum(apart).cast("double").alias("apart"))
    return shifts.select(
        F.col("camera").alias(CAMERA),
        "event_date",
        "previous_date",
        "detections",
        "previous_detections",
        (F.col("apart") / (2.0 * F.col("detections") * F.col("previous_detections"))).alias("shift"),
    )

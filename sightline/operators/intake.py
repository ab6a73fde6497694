"""Taking in a delivery of detections: rows that would break the ranking job are set aside.

A row needs a value in every declared column, and its location needs a name once the ranking looks it
up. An id that the location table lacks is fine, since the ranking calls it 'Unknown'; one that the
table holds without any name is not. Duplicates are left to the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import lookup
from sightline.sources import files

REASON = "reason"
UNNAMED = "unnamed_location"
_LOCATION, _NAME = schemas.LOCATIONS.fieldNames()


def first_null(columns: list[str]) -> Column:
    """'null_<column>' for the first of ``columns`` that is NULL, else NULL."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in columns])


def with_reasons(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Every row with the first ``reason`` to set it aside, NULL when it is acceptable."""
    names = lookup.unique_lookup(locations, _LOCATION, _NAME)
    unnamed = names.where(F.col(_NAME).isNull() & F.col(_LOCATION).isNotNull())
    marked = lookup.lookup_join(detections, unnamed.withColumn(_NAME, F.lit(UNNAMED)), _LOCATION, _NAME, out="__sl_unnamed", default="")
    reason = F.coalesce(first_null(schemas.DETECTION_COLUMNS), F.when(F.col("__sl_unnamed") == UNNAMED, F.lit(UNNAMED)))
    return marked.select(*detections.columns, reason.alias(REASON))


def take_in(detections: DataFrame, locations: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write acceptable rows, unchanged, and the others with their reason; returns the latter.

    Together the two tables hold every row of ``detections``, repeated ones included.
    """
    judged = with_reasons(detections, locations)
    files.write_table(judged.where(F.col(REASON).isNull()).drop(REASON), accepted_path)
    files.write_table(judged.where(F.col(REASON).isNotNull()), quarantine_path)
    return files.read_table(detections.sparkSession, quarantine_path, schema=judged.schema)

"""Names that a reader would take for one another: spelling variants, and one name for several ids.

Both reports count the rows of each name or id first, so only these counts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators import lookup

_SPACES = " \u00a0"


def _shared(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose value of ``column`` at least one other row has too."""
    shared = rows.groupBy(column).count().where(F.col(column).isNotNull() & (F.col("count") > 1))
    return rows.join(shared.select(column), column, "left_semi")


def _counts(table: DataFrame, key: str, **counts: Column) -> DataFrame:
    return table.groupBy(key).agg(*[value.cast("bigint").alias(name) for name, value in counts.items()])


def label_variants(rows: DataFrame, survivors: DataFrame, label: str) -> DataFrame:
    """Names that differ only by case, spaces or no-break spaces.

    Per name: ``variant_key`` (what its variants have in common), its number of ``rows``, and the
    ``detections`` among them that survive deduplication, possibly 0. NULL is no name.
    """
    one, none = F.count(F.lit(1)), F.lit(0)
    counts = _counts(rows, label, rows=one, detections=none).unionByName(_counts(survivors, label, rows=none, detections=one))
    names = counts.groupBy(label).agg(F.sum("rows").alias("rows"), F.sum("detections").alias("detections"))
    keyed = names.withColumn("variant_key", F.lower(F.translate(label, _SPACES, "")))
    return _shared(keyed, "variant_key").select("variant_key", label, "rows", "detections")


def shared_names(rows: DataFrame, survivors: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """Ids of ``rows`` or ``dim`` whose name another id has too, with their surviving ``detections``.

    Ids get the names that the lookup gives them: 'Unknown' where ``dim`` lacks the id. An id with only
    NULL names has none and is left out.
    """
    known = lookup.unique_lookup(dim, key, name).select(key, name, F.lit(True).alias("known"), F.lit(0).cast("bigint").alias("detections"))
    counted = _counts(survivors, key, detections=F.count(F.lit(1))).unionByName(_counts(rows, key, detections=F.lit(0)))
    ids = known.unionByName(counted.withColumn("known", F.lit(False)), allowMissingColumns=True).groupBy(key)
    total = ids.agg(F.max(name).alias(name), F.max("known").alias("known"), F.sum("detections").alias("detections"))
    named = total.withColumn(name, F.when(F.col("known"), F.col(name)).otherwise(F.lit(lookup.DEFAULT_NAME)))
    return _shared(named, name).select(name, key, "detections")

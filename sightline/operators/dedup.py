"""Duplicate detection on a composite key.

Rows sharing the key (NULL equal to NULL) are copies of one record. Exactly one of them survives:
the first by the caller's order columns, then by every other column, NULLs last. Exact copies are
interchangeable.

Plan shape, chosen so that one key holding a large share of all rows does not land in one task:

* ``keep_unique`` is one aggregation, ``min`` of an ordering struct per key. Map-side combining
  reduces a hot key to one row per task before the shuffle.
* ``flag_duplicates`` keeps every row. The same aggregation names each key's survivor by a row id,
  and the rows are then joined to the survivors on that id, which is unique and evenly spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.ordering import nulls_last_struct

ROW_ID = "__sl_row_id"
_BEST = "__sl_best"
_SURVIVOR = "__sl_survivor"


def _orderable(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.MapType, T.VariantType))


def survivor_columns(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> list[str]:
    """The full survivor order: the caller's columns, then every other orderable non-key column."""
    missing = [c for c in list(keys) + list(order_by) if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")
    rest = [
        f.name
        for f in df.schema.fields
        if f.name not in keys and f.name not in order_by and _orderable(f.dataType)
    ]
    return list(order_by) + rest


def _check_keys(keys: Sequence[str] | None) -> list[str]:
    if keys is None:
        raise ValueError("dedup columns are required; pass [] to turn deduplication off")
    return list(keys)


def keep_unique(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """DISTINCT ON ``keys``: one surviving row per key, columns unchanged.

    With no keys every row is kept.
    """
    keys = _check_keys(keys)
    if not keys:
        return df
    order = survivor_columns(df, keys, order_by)
    unordered = [c for c in df.columns if c not in keys and c not in order]
    if unordered:
        raise ValueError(f"columns that cannot be ordered: {', '.join(unordered)}")
    best = df.groupBy(*keys).agg(F.min(nulls_last_struct(order)).alias(_BEST))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"{_BEST}.{c}").alias(c) for c in df.columns]
    )


def with_row_id(df: DataFrame, row_id: Column | None = None) -> DataFrame:
    """Add ``__sl_row_id``, unique per row.

    ``row_id`` may name a stable identity such as a file position. The default,
    ``monotonically_increasing_id()``, is stable for file scans, whose split into partitions does
    not change when a task is recomputed.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id() if row_id is None else row_id)


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str] | None,
    order_by: Sequence[str] = (),
    flag: str = "is_unique",
    row_id: Column | None = None,
    order_all: bool = True,
) -> DataFrame:
    """Keep every row and add ``flag``: true for the one survivor of each key, false otherwise.

    An empty key list marks every row unique without a shuffle; ``None`` is an error. With
    ``order_all=False`` only ``order_by`` orders the copies, for tables where rows equal in those
    columns are exact copies; the survivor shuffle then carries only those columns.
    """
    keys = _check_keys(keys)
    if not keys:
        return flag_all_unique(df, flag)
    order = survivor_columns(df, keys, order_by) if order_all else list(order_by)
    rows = with_row_id(df, row_id)
    survivors = rows.groupBy(*keys).agg(
        F.min(nulls_last_struct(order, [F.col(ROW_ID).alias(ROW_ID)]))[ROW_ID].alias(_SURVIVOR)
    )
    flagged = rows.join(
        survivors.select(_SURVIVOR), rows[ROW_ID] == survivors[_SURVIVOR], "left"
    )
    return flagged.select(*df.columns, F.col(_SURVIVOR).isNotNull().alias(flag))


def flag_all_unique(df: DataFrame, flag: str = "is_unique") -> DataFrame:
    """Every row marked unique; nothing is compared."""
    return df.withColumn(flag, F.lit(True))


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows: the key, ``n_records`` and ``n_duplicates``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .withColumn("n_duplicates", F.col("n_records") - 1)
    )


def conflicting_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    variant_columns: Sequence[str],
    order_by: Sequence[str],
    kept: dict[str, str],
) -> DataFrame:
    """Keys whose rows disagree on ``variant_columns`` (NULL equal to NULL).

    Returns the key, ``n_records``, ``n_variants`` (distinct value tuples) and, for each
    ``kept[column] = alias``, the survivor's value of ``column``. Timestamps that differ alone are
    no conflict. Two aggregations, both combining map-side, then a join of small results.
    """
    order = survivor_columns(df, keys, order_by)
    variant = F.struct(*[F.col(c) for c in variant_columns])
    per_variant = df.groupBy(*keys, variant.alias("__sl_variant")).agg(
        F.count(F.lit(1)).alias("__sl_n"),
        F.min(nulls_last_struct(order)).alias(_BEST),
    )
    per_key = per_variant.groupBy(*keys).agg(
        F.sum("__sl_n").alias("n_records"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min(_BEST).alias(_BEST),
    )
    return per_key.where(F.col("n_variants") > 1).select(
        *keys,
        "n_records",
        "n_variants",
        *[F.col(f"{_BEST}.{c}").alias(a) for c, a in kept.items()],
    )


def duplicates_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    group: dict[str, Column],
    limit: float | None = None,
) -> DataFrame:
    """Per group: ``rows``, ``duplicate_rows`` (rows that are not their key's survivor) and
    ``duplicate_rate``; with ``limit`` also ``over_limit``.

    Each row counts in its own group. Duplicates are all rows minus survivors, so the plan is two
    aggregations (rows per group, survivors per group) and a join of their small results; no row
    is joined back to its key.
    """
    names = list(group)
    grouped = [e.alias(n) for n, e in group.items()]
    rows = df.groupBy(*grouped).agg(F.count(F.lit(1)).alias("rows"))
    kept = keep_unique(df, keys, order_by)
    surv = kept.groupBy(*grouped).agg(F.count(F.lit(1)).alias("__sl_survivors"))
    surv = surv.select(*[F.col(n).alias(f"__sl_g_{n}") for n in names], "__sl_survivors")
    cond = None
    for n in names:
        eq = rows[n].eqNullSafe(surv[f"__sl_g_{n}"])
        cond = eq if cond is None else cond & eq
    out = rows.join(surv, cond, "left").select(
        *names,
        "rows",
        (F.col("rows") - F.coalesce(F.col("__sl_survivors"), F.lit(0))).alias("duplicate_rows"),
    )
    out = out.withColumn("duplicate_rate", F.col("duplicate_rows") / F.col("rows"))
    if limit is not None:
        out = out.withColumn("over_limit", F.col("duplicate_rate") > F.lit(limit))
    return out

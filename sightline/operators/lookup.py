"""Dimension lookups that never multiply rows.

A dimension is first reduced to one value per key (the greatest non-NULL value), then joined with
NULL-safe equality. A key absent from the dimension gets a default; a present key whose values are
all NULL keeps NULL. The reduced dimension is broadcast only after its row count has been checked
against a bound; beyond it the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NAME = "Unknown"
# Largest dimension broadcast to every task (about 1 GB of short names).
BROADCAST_MAX_ROWS = 2_000_000

_KEY = "__sl_lookup_key"
_VALUE = "__sl_lookup_value"
_MATCHED = "__sl_lookup_matched"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows of ``df``.
    """
    if max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_lookup(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key (NULL included): the greatest non-NULL value by code point, else NULL."""
    return dim.groupBy(key).agg(F.max(value).alias(value))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value: str,
    out: str | None = None,
    default: str = DEFAULT_NAME,
    lookup_key: str | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add column ``out`` (default ``value``) from a key-unique ``lookup`` by NULL-safe equality.

    A key missing from ``lookup`` gets ``default``; a matched NULL value stays NULL. Every row of
    ``df`` appears exactly once.
    """
    lk = lookup.select(
        F.col(lookup_key or key).alias(_KEY),
        F.col(value).alias(_VALUE),
        F.lit(True).alias(_MATCHED),
    )
    lk = bounded_broadcast(lk, broadcast_max_rows)
    joined = df.join(lk, df[key].eqNullSafe(lk[_KEY]), "left")
    name = F.when(F.col(_MATCHED), F.col(_VALUE)).otherwise(F.lit(default))
    return joined.select(*df.columns, name.alias(out or value))


def unmatched_keys(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) appears nowhere in ``dim``."""
    keys = dim.select(F.col(dim_key or key).alias(_KEY)).distinct()
    keys = bounded_broadcast(keys)
    return df.join(keys, df[key].eqNullSafe(keys[_KEY]), "left_anti")


def key_conflicts(dim: DataFrame, key: str, value: str) -> DataFrame:
    """Keys held by two or more dimension rows: ``n_rows``, ``n_names`` (distinct non-NULL values)
    and ``chosen_name``, the value the lookup uses."""
    return (
        dim.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col(value)).alias("n_names"),
            F.max(value).alias("chosen_name"),
        )
        .where(F.col("n_rows") > 1)
    )

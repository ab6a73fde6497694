"""Hot-key detection and salted counting.

A key is hot when its row count is strictly above ``threshold`` times the upper median of all
keys' counts, counted on a Bernoulli sample of the rows. Rows of hot keys are spread over
``salt_factor`` salts, all other rows keep one salt. Rows are counted per (group, item, salt) and the
partial counts summed back, which gives exactly the rows of the plain ranking for any sample and salt
assignment.

The sample is a hash of a stable row identity compared with the fraction, so the same seed picks
the same rows whatever the partitioning, and a recomputed task picks the same rows again. Hot keys
are at most the keys seen in the sample; their set is broadcast only after its size was checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.stats import upper_median
from sightline.operators import lookup, ranking

DEFAULT_SAMPLE_FRACTION = 0.1
DEFAULT_THRESHOLD = 3.0
DEFAULT_SALT_FACTOR = 10
DEFAULT_SEED = 42
# Largest hot-key set that is broadcast; larger sets are joined with a shuffle.
HOT_KEYS_BROADCAST_MAX_ROWS = 1_000_000

_HOT = "__sl_hot"
_SALT = "salt"
_UNIT = 2.0**-53


def _identity(df: DataFrame, identity: Sequence[Column | str] | None) -> list[Column]:
    if identity:
        return [F.col(c) if isinstance(c, str) else c for c in identity]
    return [F.col(c) for c in df.columns]


def uniform(identity: Sequence[Column], seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of ``identity`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *identity)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_UNIT)


def sample_rows(
    df: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    identity: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement; rows are unchanged.

    ``identity`` names what makes a row distinct (for example its file position); by default the
    row's own values are hashed, which keeps or drops exact copies together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    if fraction >= 1.0:
        return df
    return df.where(uniform(_identity(df, identity), seed) < F.lit(fraction))


def key_frequencies(df: DataFrame, group: Sequence[str], count: str = "n") -> DataFrame:
    """Rows per key (NULL is a key)."""
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(count))


def median_key_count(freqs: DataFrame, count: str = "n") -> DataFrame:
    """One row: ``keys`` and ``median_count``, the upper median of the counts; no row when empty."""
    return (
        freqs.agg(F.count(F.lit(1)).alias("keys"), upper_median(count).alias("median_count"))
        .where(F.col("keys") > 0)
    )


def detect_skewed_keys(
    freqs: DataFrame, threshold: float = DEFAULT_THRESHOLD, count: str = "n"
) -> DataFrame:
    """Keys whose count is strictly above ``threshold`` times the upper median of all counts.

    The median is a scalar subquery, computed once; with one or two keys none is hot at the default
    threshold, and an empty input has none.
    """
    median = median_key_count(freqs, count).select("median_count").scalar()
    return (
        freqs.withColumn("median_count", median)
        .where(F.col(count) > F.lit(threshold) * F.col("median_count"))
    )


def hot_keys(
    df: DataFrame,
    group: Sequence[str],
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = DEFAULT_SEED,
    identity: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Hot keys found on a sample of ``df``: the distinct key columns only."""
    sampled = sample_rows(df, fraction, seed, identity)
    return detect_skewed_keys(key_frequencies(sampled, group), threshold).select(*group)


def _mark_hot(df: DataFrame, hot: DataFrame, group: Sequence[str], how: str) -> DataFrame:
    keyed = hot.select(*[F.col(c).alias(f"__sl_hk_{c}") for c in group])
    keyed = lookup.bounded_broadcast(keyed, HOT_KEYS_BROADCAST_MAX_ROWS)
    cond = None
    for c in group:
        eq = df[c].eqNullSafe(keyed[f"__sl_hk_{c}"])
        cond = eq if cond is None else cond & eq
    return df.join(keyed, cond, how)


def split_by_skew(
    df: DataFrame, hot: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """(rows of hot keys, rows of the other keys), NULL keys matching a hot NULL key."""
    return _mark_hot(df, hot, group, "left_semi"), _mark_hot(df, hot, group, "left_anti")


def salt_of(identity: Sequence[Column], salt_factor: int) -> Column:
    """A salt in [0, salt_factor), a deterministic hash of the row."""
    return F.pmod(F.xxhash64(*identity), F.lit(salt_factor)).cast("int")


def salted_partial_count(
    hot_rows: DataFrame,
    group: Sequence[str],
    item: str,
    salt_factor: int = DEFAULT_SALT_FACTOR,
    identity: Sequence[Column | str] | None = None,
    count: str = "n",
    salted: Column | None = None,
) -> DataFrame:
    """Rows per (group, item, salt); for each (group, item) the counts sum to its row count.

    Rows for which ``salted`` is not true all have salt 0.
    """
    if salt_factor < 1:
        raise ValueError(f"salt_factor must be at least 1, got {salt_factor}")
    salt = salt_of(_identity(hot_rows, identity), salt_factor)
    if salted is not None:
        salt = F.when(salted, salt).otherwise(F.lit(0))
    return hot_rows.groupBy(*group, item, salt.alias(_SALT)).agg(F.count(F.lit(1)).alias(count))


def desalted_count(partial: DataFrame, group: Sequence[str], item: str, count: str = "n") -> DataFrame:
    """Partial counts summed back per (group, item)."""
    return partial.groupBy(*group, item).agg(F.sum(count).cast("long").alias(count))


def top_items_skew_aware(
    df: DataFrame,
    group: Sequence[str],
    item: str,
    top_x: int | None = ranking.DEFAULT_TOP_X,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    threshold: float = DEFAULT_THRESHOLD,
    salt_factor: int = DEFAULT_SALT_FACTOR,
    seed: int = DEFAULT_SEED,
    identity: Sequence[Column | str] | None = None,
    keep_count: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Rank items per group over already deduplicated rows, salting hot groups.

    ``hot`` may give the hot groups found elsewhere; by default they are found on a sample of
    ``df``. All of it is one lazy plan: rows are marked by a join with the hot groups, which Spark turns
    into a broadcast once it knows that they are few, and only marked rows are salted. Returns the group columns,
    ``item_rank`` and the item (and ``n`` with ``keep_count``).
    """
    ranking.check_top_x(top_x)
    if hot is None:
        hot = hot_keys(df, group, sample_fraction, threshold, seed, identity)
    keys = hot.select(*[F.col(c).alias(f"__sl_hk_{c}") for c in group], F.lit(True).alias(_HOT))
    same = [df[c].eqNullSafe(keys[f"__sl_hk_{c}"]) for c in group]
    marked = df.join(keys, reduce(and_, same), "left")
    partial = salted_partial_count(marked, group, item, salt_factor, _identity(df, identity), salted=F.col(_HOT))
    counts = desalted_count(partial, group, item)
    ranked = ranking.top_x_per_group(ranking.rank_items(counts, group, item), top_x)
    cols = [*group, ranking.RANK, item] + ([ranking.COUNT] if keep_count else [])
    return ranked.select(*cols)

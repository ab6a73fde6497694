"""Counting, ranking and top-k per group.

Counts are a hash aggregation with map-side combining, so a hot group costs one partial row per
(group, item) per task. Ranks come from ``row_number`` over the counted rows, which are bounded by
the number of distinct items per group; when the ranks are cut to ``top_x``, Spark limits each
group on both sides of the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.dedup import keep_unique

RANK = "item_rank"
COUNT = "n"
DEFAULT_TOP_X = 10


def check_top_x(top_x: int | None) -> int | None:
    """``None`` keeps every rank, 0 none; a negative value raises ``ValueError``."""
    if top_x is None:
        return None
    if isinstance(top_x, bool) or not isinstance(top_x, int):
        raise ValueError(f"top_x must be an integer or None, got {top_x!r}")
    if top_x < 0:
        raise ValueError(f"top_x must not be negative, got {top_x}")
    return top_x


def _check_group(group: Sequence[str] | None, item: str | None) -> tuple[list[str], str]:
    if not group:
        raise ValueError("group columns are required")
    if not item:
        raise ValueError("a rank column is required")
    return list(group), item


def count_items(df: DataFrame, group: Sequence[str], item: str, count: str = COUNT) -> DataFrame:
    """Rows per (group columns, item); NULLs are values and rows count whatever is NULL."""
    group, item = _check_group(group, item)
    return df.groupBy(*group, item).agg(F.count(F.lit(1)).alias(count))


def rank_items(
    counts: DataFrame, group: Sequence[str], item: str, count: str = COUNT, rank: str = RANK
) -> DataFrame:
    """Number the items of each group from 1 by count descending, then item ascending, NULL last.

    Ranks are never shared.
    """
    group, item = _check_group(group, item)
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(item).asc_nulls_last())
    return counts.withColumn(rank, F.row_number().over(w).cast("int"))


def top_x_per_group(ranked: DataFrame, top_x: int | None, rank: str = RANK) -> DataFrame:
    """Keep ranks 1 to ``top_x``; smaller groups give fewer rows."""
    top_x = check_top_x(top_x)
    if top_x is None:
        return ranked
    return ranked.where(F.col(rank) <= F.lit(top_x))


def top_items(
    df: DataFrame,
    group: Sequence[str] | None,
    item: str | None,
    dedup: Sequence[str] | None,
    top_x: int | None = DEFAULT_TOP_X,
    order_by: Sequence[str] = (),
    keep_count: bool = False,
) -> DataFrame:
    """The ranking operator: deduplicate on ``dedup``, count per (group, item), rank and cut.

    Returns the group columns, ``item_rank`` and the item (and ``n`` with ``keep_count``). An empty
    ``dedup`` counts every row; ``None`` for ``dedup``, a missing group list or rank column, or a
    negative ``top_x`` raise ``ValueError`` before any data is read.
    """
    group, item = _check_group(group, item)
    check_top_x(top_x)
    survivors = keep_unique(df, dedup, order_by)
    ranked = top_x_per_group(rank_items(count_items(survivors, group, item), group, item), top_x)
    cols = [*group, RANK, item] + ([COUNT] if keep_count else [])
    return ranked.select(*cols)

"""Exact order statistics as built-in aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_median(column: str) -> Column:
    """Element ``n div 2`` (from 0) of the ``n`` values sorted ascending, as BIGINT.

    ``percentile_disc(0.5)`` over the values sorted descending lands on exactly that element. The
    aggregate keeps a map from distinct value to frequency with partial aggregation, so its state
    grows with the number of distinct values, not with the number of rows; counts whose sum is
    ``N`` have at most ``sqrt(2N)`` distinct values. For counts 1, 2, 10, 100 it gives 10.
    """
    return F.expr(
        f"CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}` DESC) AS BIGINT)"
    )

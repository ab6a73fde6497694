"""Orderings expressed as comparable structs.

``min(struct(...))`` picks the first row of a group in one aggregation with map-side combining, so
a hot group shrinks to one row per task before the shuffle. Spark orders NULL before any value in
a struct; each field is therefore preceded by its NULL flag, which puts NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_FLAG_PREFIX = "__sl_null_"


def nulls_last_struct(columns: Sequence[str], extra: Sequence[Column] = ()) -> Column:
    """A struct that sorts rows by ``columns`` ascending with NULLs last, then by ``extra``.

    Field ``c`` of the struct holds column ``c`` unchanged, so the winner's values can be read back
    by name.
    """
    fields: list[Column] = []
    for c in columns:
        fields.append(F.col(c).isNull().alias(NULL_FLAG_PREFIX + c))
        fields.append(F.col(c).alias(c))
    fields.extend(extra)
    return F.struct(*fields)

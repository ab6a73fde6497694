"""Conforming tables to declared schemas and checking NOT NULL columns.

Spark file scans make every column nullable, so NOT NULL is enforced on values: each declared
column is matched by name, cast without ANSI errors, and guarded by ``raise_error`` so that a NULL
or a value that does not cast fails the job with a message naming the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _zero(dt: T.DataType) -> Column:
    """A non-NULL value of ``dt``, used only to tell the optimizer a guarded column is not NULL."""
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dt)
    if isinstance(dt, T.DateType):
        return F.date_from_unix_date(F.lit(0))
    return F.lit(0).cast(dt)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to declared types.

    A missing column raises ``ValueError`` at once. When the plan runs, a NULL in a NOT NULL
    column or a value that does not cast fails the whole job with an error naming the column.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = F.col(f.name)
        cast = src.try_cast(f.dataType)
        guarded = F.when(
            src.isNotNull() & cast.isNull(),
            F.raise_error(F.lit(f"column {f.name}: value does not cast to {f.dataType.simpleString()}")),
        )
        if not f.nullable:
            guarded = guarded.when(
                src.isNull(), F.raise_error(F.lit(f"column {f.name}: NULL in a NOT NULL column"))
            )
            value = F.coalesce(guarded.otherwise(cast), _zero(f.dataType))
        else:
            value = guarded.otherwise(cast)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def null_check(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per declared NOT NULL column: ``column_name``, ``declared_type``, ``null_rows``, ``passed``.

    One aggregation pass; every declared column gets a row, with or without NULLs.
    """
    fields = [f for f in schema.fields if not f.nullable]
    counts = df.agg(
        *[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("declared_type"),
                    F.col(f"c{i}").alias("null_rows"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("r")
    return counts.select(rows).select(
        "r.column_name", "r.declared_type", "r.null_rows", (F.col("r.null_rows") == 0).alias("passed")
    )

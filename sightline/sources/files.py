"""Reading and writing tables as Parquet, CSV or JSON Lines.

Format names are case-insensitive and checked before any read or write. Writes default to the
``overwrite`` save mode. CSV keeps leading and trailing spaces in both directions. Every field is
written in quotes, since Spark would otherwise leave those spaces bare; empty text and NULL are both
written as an empty field, and an empty field reads as NULL. Large tables are written as several CSV
files, since a file whose text may hold line breaks is read by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
DEFAULT_MODE = "overwrite"

# Options that keep text exactly as written: no trimming, UTF-8, quotes doubled inside quoted
# fields as in RFC 4180.
_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quoteAll": "true",
    "maxRecordsPerFile": "1000000",
}


def check_format(fmt: str) -> str:
    """The lower-case format name; an unknown format raises ``ValueError``."""
    name = (fmt or "").lower()
    if name not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return name


def check_mode(mode: str | None) -> str:
    """The save mode, ``overwrite`` when omitted; an unknown mode raises ``ValueError``."""
    name = DEFAULT_MODE if mode is None else mode.lower()
    if name not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return name


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a table. Without a schema, Parquet keeps its own, JSON is inferred and CSV is all text.

    A CSV file whose text may hold line breaks is read by one task. Where it has none, turn
    ``multi_line`` off and Spark splits large files over many tasks.
    """
    name = check_format(fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if name == "parquet":
        return reader.parquet(path)
    if name == "csv":
        return reader.options(**_CSV_READ_OPTIONS, multiLine=multi_line).csv(path)
    return reader.json(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str | None = None,
    partition_by: Sequence[str] = (),
    dynamic_partitions: bool = False,
) -> None:
    """Write a table; ``mode`` defaults to ``overwrite``.

    With ``dynamic_partitions`` an overwrite replaces only the partitions present in ``df``.
    """
    name = check_format(fmt)
    m = check_mode(mode)
    writer = df.write.mode(m)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if name == "parquet":
        writer.option("compression", "zstd").parquet(path)
    elif name == "csv":
        writer.options(**_CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.option("encoding", "UTF-8").json(path)


def cast_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to declared types.

    An empty text field becomes NULL; any other text that does not cast fails the job, naming the
    column. A missing column raises ``ValueError`` before any data is read.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select(*[_cast(df, f).alias(f.name) for f in schema.fields])


def _cast(df: DataFrame, field: T.StructField) -> Column:
    column = F.col(field.name)
    value = column.try_cast(field.dataType)
    if df.schema[field.name].dataType != T.StringType() or field.dataType == T.StringType():
        return value
    problem = F.concat(F.lit(f"column {field.name} does not cast to {field.dataType.simpleString()}: "), column)
    bad = column.isNotNull() & (column != "") & value.isNull()
    return F.when(bad, F.raise_error(problem).cast(field.dataType)).otherwise(value)


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """Read a table and conform it to a declared schema, matching columns by name."""
    return cast_by_name(read_table(spark, path, fmt, multi_line=multi_line), schema)


def with_source_position(df: DataFrame, name: str = "__sl_pos") -> DataFrame:
    """Add a struct naming each row's file and position in it, for file-backed DataFrames.

    The value depends only on the files, not on how Spark splits them into partitions, so it stays
    the same when a lost task is recomputed or the split size changes.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )

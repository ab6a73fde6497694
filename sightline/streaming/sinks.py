"""Idempotent micro-batch sinks.

Each batch is written under ``batch_id=<id>`` (plus any further partition columns) with dynamic
partition overwrite. A batch that runs again, because the stream restarted before committing it or
because it is replayed on purpose, replaces exactly its own earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schemas
from sightline.sources import files

BATCH_ID = "batch_id"


def land_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch so that writing the same batch id again replaces it."""
    files.write_table(
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")),
        path,
        partition_by=[*partition_by, BATCH_ID],
        dynamic_partitions=True,
    )


def batch_lander(
    path: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    partition_by: Sequence[str] = (),
    persist: bool = False,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: optionally transform the batch, then land it idempotently.

    With ``persist`` the micro-batch is kept in memory while a transform that reads it several
    times runs, so the stream's plan runs once per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if persist:
            batch.persist()
        try:
            out = transform(batch, batch_id) if transform is not None else batch
            land_batch(out, batch_id, path, partition_by)
        finally:
            if persist:
                batch.unpersist()

    return write


def read_landed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A landed table without its batch column, columns in the given order; it may have no rows."""
    schema = T.StructType([T.StructField(c, schemas.LANDED_TYPES[c]) for c in columns])
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_batches(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A landed table with the number of the micro-batch that wrote each row; it may have no rows."""
    schema = T.StructType([T.StructField(c, schemas.LANDED_TYPES[c]) for c in columns])
    return spark.read.schema(schema.add(BATCH_ID, T.LongType())).parquet(path).select(*columns, BATCH_ID)


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    trigger: str | None = "10 seconds",
    output_mode: str = "append",
):
    """Start a ``foreachBatch`` query; ``trigger=None`` processes what is available, then stops."""
    writer = (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


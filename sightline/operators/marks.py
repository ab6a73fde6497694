"""Flags for the rows of a wide table that are worked out on narrow columns.

A staged table numbers its rows. Which of them have a property is kept as one bit a row, in blocks of
32,768 rows. These blocks are small enough for every task to hold, so that the wide rows get their flag
where they are read and are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources import files

ROW = "__sl_row"
_BLOCK, _BIT, _BITS = "__sl_block", "__sl_bit", "__sl_bits"


def number_rows(table: DataFrame) -> DataFrame:
    """Add a number to each row; write the table before using it, so that the numbers stay."""
    return table.withColumn(ROW, F.monotonically_increasing_id())


def write_marks(rows: DataFrame, path: str) -> DataFrame:
    """Keep the row numbers of ``rows`` as bits under ``path``; returns them for ``flag_marked``."""
    placed = rows.select(F.bitmap_bucket_number(ROW).alias(_BLOCK), F.bitmap_bit_position(ROW).alias(_BIT))
    blocks = placed.repartition(_BLOCK).groupBy(_BLOCK).agg(F.bitmap_construct_agg(_BIT).alias(_BITS))
    files.write_table(blocks, path)
    return rows.sparkSession.read.schema(blocks.schema).parquet(path)


def flag_marked(table: DataFrame, marks: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether the row's number is among ``marks``."""
    bit = F.bitmap_bit_position(ROW)
    byte = F.conv(F.hex(F.substring(_BITS, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    placed = table.withColumn(_BLOCK, F.bitmap_bucket_number(ROW))
    return placed.join(F.broadcast(marks), _BLOCK, "left").withColumn(flag, marked).drop(_BLOCK, _BITS)

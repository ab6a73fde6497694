"""Stream sources: bus messages read as a file stream with a declared schema, then parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline import schemas
from sightline.operators import messages as msg


def single_file_pattern(path: str) -> str:
    """A glob matching exactly one file, so that a single file can serve as a stream source.

    A file stream source lists a folder or a glob; a bracketed last character keeps the path a
    glob without matching anything else.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of bus messages from the files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.MESSAGES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def parsed_stream(stream: DataFrame) -> DataFrame:
    """Messages with parsed fields, ``reason`` and ``is_valid``."""
    return msg.parse_messages(stream)


def valid_stream(stream: DataFrame) -> DataFrame:
    """Valid messages: message columns, the five parsed fields and ``event_time``."""
    return msg.valid_messages(parsed_stream(stream))


def dead_letter_stream(stream: DataFrame) -> DataFrame:
    """Invalid messages with the payload unchanged and the rejection reason."""
    return msg.dead_letters(parsed_stream(stream))

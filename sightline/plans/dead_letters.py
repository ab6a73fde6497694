"""Recovery of rejected messages whose fault is understood.

Two faults of the producers are known: an object sent as the only element of an array, and the event
time sent as ``timestamp``. Nothing else is guessed, and no text becomes a number. Messages keep their
payload as it was sent; only the fields parsed from it are mended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.payload import parse_payload
from sightline.operators import messages as msg
from sightline.plans import layers
from sightline.sources import files, workspace

# A detection field and the name under which some producers send it.
RENAMED = {"timestamp_detected": "timestamp"}
_MENDED = "__sl_mended_payload"


def mend(rejected: DataFrame) -> DataFrame:
    """Rejected messages parsed again with the known faults mended; ``is_valid`` tells which now are.

    The text within the brackets of an array is parsed as one value, so an array of several fails.
    """
    element = F.regexp_extract("payload", r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$", 1)
    plain = rejected.select(*msg.MESSAGE_COLUMNS, "payload")
    mended = plain.withColumn(_MENDED, F.when(element != "", element).otherwise(F.col("payload")))
    return parse_payload(mended, _MENDED, RENAMED).drop(_MENDED)


def recover(
    spark: SparkSession, rejected: DataFrame, locations: DataFrame, paths: layers.LayerPaths, dead_letter_path: str
) -> DataFrame:
    """Add recovered detections to the layers and write what stays rejected to ``dead_letter_path``.

    A detection that a valid message carries keeps its rows and gets no others. Recovered rows go to
    all three layers, the raw one included, so a later replay keeps them. Running it again adds
    nothing. Returns the serving rows that this run added.
    """
    staging = workspace.new_folder(spark, "recovery")
    parsed = mend(rejected)
    files.write_table(parsed, staging)
    parsed = spark.read.schema(parsed.schema).parquet(staging)
    files.write_table(msg.dead_letters(parsed), dead_letter_path)

    carried = layers.read_layer(spark, paths.processed, layers.PROCESSED_COLUMNS).select("detection_oid")
    missing = parsed.where("is_valid").join(carried, "detection_oid", "left_anti").select(*parsed.columns)
    added = workspace.new_folder(spark, "recovered")
    files.write_table(missing, f"{added}/messages")
    missing = spark.read.schema(parsed.schema).parquet(f"{added}/messages")
    serving = layers.append_parsed(spark, missing, locations, paths)
    rows = serving.join(missing.select("detection_oid"), "detection_oid", "left_semi").select(*serving.columns)
    files.write_table(rows, f"{added}/serving")
    workspace.remove_own_folder(spark, staging)
    return layers.read_layer(spark, f"{added}/serving", layers.SERVING_COLUMNS)

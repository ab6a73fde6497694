"""Bus messages: parse payloads, split valid from rejected, and find each detection's first delivery.

A detection's first delivery is its valid message row with the earliest publish time, then the
least message id, then the least delivery attempt. Rows equal in message id and delivery attempt
are exact copies, so that order fixes the first delivery up to interchangeable copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.payload import PAYLOAD_FIELDS, VALID, parse_payload
from sightline.functions.timecols import epoch_to_timestamp, utc_date, utc_date_of_epoch
from sightline.operators import dedup
from sightline.schemas import MESSAGE_FIRST_DELIVERY_ORDER

FIELD_NAMES = [name for name, _ in PAYLOAD_FIELDS]
MESSAGE_COLUMNS = ["message_id", "publish_time", "delivery_attempt"]
VALID_REASON = VALID


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the five parsed detection fields (NULL unless valid), ``reason`` and ``is_valid``."""
    return parse_payload(messages, payload)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, the detection time as a TIMESTAMP."""
    return df.withColumn("event_time", epoch_to_timestamp("timestamp_detected"))


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Valid rows: message columns, parsed fields and ``event_time``; copies kept."""
    return with_event_time(
        parsed.where(F.col("is_valid")).select(*MESSAGE_COLUMNS, *FIELD_NAMES)
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Invalid rows: message columns, the payload unchanged and the rejection ``reason``."""
    return parsed.where(~F.col("is_valid")).select(*MESSAGE_COLUMNS, "payload", "reason")


def flag_first_deliveries(parsed: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: true for valid rows other than their detection's first delivery.

    Invalid rows are never duplicates. Survivors are chosen per detection id with map-side
    combining, then joined back to the rows on a unique row id.
    """
    flagged = dedup.flag_duplicates(
        parsed,
        ["detection_oid"],
        MESSAGE_FIRST_DELIVERY_ORDER,
        flag="__sl_first",
        order_all=False,
    )
    return flagged.withColumn("is_duplicate", F.col("is_valid") & ~F.col("__sl_first")).drop(
        "__sl_first"
    )


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per detection id of valid rows: its first delivery."""
    return dedup.keep_unique(valid, ["detection_oid"], MESSAGE_FIRST_DELIVERY_ORDER)


def serving_rows(messages: DataFrame) -> DataFrame:
    """Valid, unique detections from raw messages: one per detection id, from its first delivery,
    with ``event_time`` and ``event_date``; names are not attached."""
    valid = valid_messages(parse_messages(messages))
    first = first_deliveries(valid)
    return first.withColumn("event_date", utc_date_of_epoch("timestamp_detected"))


def ingest_date(col: str = "publish_time") -> F.Column:
    """UTC date of the ingestion (publish) time."""
    return utc_date(col)

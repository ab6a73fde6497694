"""Declared schemas of the detection tables and of the jobs' outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Detections: one delivery of a detection by a camera.
DETECTIONS = T.StructType(
    [
        T.StructField("geographical_location_oid", T.LongType(), False),
        T.StructField("video_camera_oid", T.LongType(), False),
        T.StructField("detection_oid", T.LongType(), False),
        T.StructField("item_name", T.StringType(), False),
        T.StructField("timestamp_detected", T.LongType(), False),
    ]
)

# Locations: the lookup from location id to name.
LOCATIONS = T.StructType(
    [
        T.StructField("geographical_location_oid", T.LongType(), False),
        T.StructField("geographical_location", T.StringType(), False),
    ]
)

# Output of the top-items-by-location job.
TOP_ITEMS_OUTPUT = T.StructType(
    [
        T.StructField("geographical_location", T.StringType(), False),
        T.StructField("item_rank", T.IntegerType(), False),
        T.StructField("item_name", T.StringType(), False),
    ]
)

# Raw bus messages carrying the detection stream.
MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("delivery_attempt", T.IntegerType(), True),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("camera_serial", T.StringType(), True),
                    T.StructField("firmware", T.StringType(), True),
                    T.StructField("schema_version", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Columns of the tables that streams land; declared, since a table without rows has no file to tell them.
LANDED_TYPES = {f.name: f.dataType for f in [*MESSAGES.fields, *DETECTIONS.fields, *LOCATIONS.fields]} | {
    "event_time": T.TimestampType(),
    "reason": T.StringType(),
    "is_valid": T.BooleanType(),
    "is_duplicate": T.BooleanType(),
    "ingest_date": T.DateType(),
    "window_start": T.TimestampType(),
    "n": T.LongType(),
}

DETECTION_COLUMNS = [f.name for f in DETECTIONS.fields]

# Survivor order among copies of one detection: earliest event time first, then the other columns.
DETECTION_SURVIVOR_ORDER = [
    "timestamp_detected",
    "geographical_location_oid",
    "video_camera_oid",
    "item_name",
]

# First delivery of a detection on the bus: earliest publish time, then message id, then attempt.
MESSAGE_FIRST_DELIVERY_ORDER = ["publish_time", "message_id", "delivery_attempt"]

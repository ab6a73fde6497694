"""Reference SQL for the bus-message jobs, in DuckDB's dialect.

Each constant states what one job returns, over views named ``detection_messages`` and
``locations``. The tests run these statements in DuckDB and compare their rows with Spark.
"""

# A payload's validity and rejection reason, tested in this order: NULL payload, not a JSON
# object, a detection field absent or JSON null, a field of the wrong JSON type.
_FIELDS = [
    "geographical_location_oid",
    "video_camera_oid",
    "detection_oid",
    "item_name",
    "timestamp_detected",
]
_INT_FIELDS = [f for f in _FIELDS if f != "item_name"]


def _missing(f: str) -> str:
    return f"coalesce(json_type(payload, '$.{f}'), 'NULL') = 'NULL'"


def _int_ok(f: str) -> str:
    return (
        f"(json_type(payload, '$.{f}') = 'BIGINT' OR (json_type(payload, '$.{f}') = 'UBIGINT' AND "
        f"TRY_CAST(json_extract_string(payload, '$.{f}') AS HUGEINT) <= 9223372036854775807))"
    )


_REASON = f"""
CASE WHEN payload IS NULL THEN 'null_payload'
     WHEN NOT json_valid(payload) THEN 'not_json'
     WHEN json_type(payload) <> 'OBJECT' THEN 'not_json'
     WHEN {' OR '.join(_missing(f) for f in _FIELDS)} THEN 'missing_field'
     WHEN NOT ({' AND '.join(_int_ok(f) for f in _INT_FIELDS)}
               AND json_type(payload, '$.item_name') = 'VARCHAR') THEN 'bad_type'
     ELSE 'valid' END"""

PARSED = f"""
reasoned AS (
  SELECT message_id, publish_time, delivery_attempt, payload, {_REASON} AS reason
  FROM detection_messages
),
parsed AS (
  SELECT message_id, publish_time, delivery_attempt, payload, reason, reason = 'valid' AS is_valid,
         CASE WHEN reason = 'valid' THEN CAST(json_extract_string(payload, '$.geographical_location_oid') AS BIGINT) END AS geographical_location_oid,
         CASE WHEN reason = 'valid' THEN CAST(json_extract_string(payload, '$.video_camera_oid') AS BIGINT) END AS video_camera_oid,
         CASE WHEN reason = 'valid' THEN CAST(json_extract_string(payload, '$.detection_oid') AS BIGINT) END AS detection_oid,
         CASE WHEN reason = 'valid' THEN json_extract_string(payload, '$.item_name') END AS item_name,
         CASE WHEN reason = 'valid' THEN CAST(json_extract_string(payload, '$.timestamp_detected') AS BIGINT) END AS timestamp_detected
  FROM reasoned
),
valid AS (
  SELECT message_id, publish_time, delivery_attempt, geographical_location_oid, video_camera_oid,
         detection_oid, item_name, timestamp_detected,
         make_timestamp(timestamp_detected * 1000000) AS event_time,
         CAST(make_timestamp((timestamp_detected - timestamp_detected % 86400) * 1000000) AS DATE) AS event_date,
         row_number() OVER (PARTITION BY detection_oid
                            ORDER BY publish_time, message_id, delivery_attempt) AS delivery_no
  FROM parsed WHERE is_valid
),
names AS (
  SELECT geographical_location_oid AS name_oid, max(geographical_location) AS name, TRUE AS matched
  FROM locations GROUP BY geographical_location_oid
),
named AS (
  SELECT v.*, CASE WHEN l.matched THEN l.name ELSE 'Unknown' END AS geographical_location
  FROM valid v LEFT JOIN names l ON v.geographical_location_oid IS NOT DISTINCT FROM l.name_oid
),
serving AS (
  SELECT detection_oid, geographical_location_oid, video_camera_oid, item_name, timestamp_detected,
         event_time, event_date, geographical_location, message_id, publish_time
  FROM named WHERE delivery_no = 1
)"""

RAW_LAYER_SQL = f"""
WITH {PARSED},
flags AS (
  SELECT p.*, row_number() OVER (PARTITION BY CASE WHEN is_valid THEN detection_oid END, is_valid
                                 ORDER BY publish_time, message_id, delivery_attempt) AS delivery_no
  FROM parsed p
)
SELECT message_id, publish_time, delivery_attempt, payload, geographical_location_oid,
       video_camera_oid, detection_oid, item_name, timestamp_detected, is_valid,
       is_valid AND delivery_no > 1 AS is_duplicate,
       CAST(timezone('UTC', publish_time) AS DATE) AS ingest_date
FROM flags
"""

PROCESSED_LAYER_SQL = f"""
WITH {PARSED}
SELECT message_id, publish_time, delivery_attempt, geographical_location_oid, video_camera_oid,
       detection_oid, item_name, timestamp_detected, event_time, event_date, geographical_location,
       delivery_no > 1 AS is_duplicate
FROM named
"""

SERVING_LAYER_SQL = f"""
WITH {PARSED}
SELECT * FROM serving
"""

SERVING_VOLUME_BY_HOUR_SQL = f"""
WITH {PARSED}
SELECT make_timestamp((timestamp_detected - timestamp_detected % 3600) * 1000000) AS period_start,
       count(*) AS detections
FROM serving GROUP BY 1
"""

SERVING_VOLUME_BY_DAY_SQL = f"""
WITH {PARSED}
SELECT event_date, geographical_location_oid, count(*) AS detections FROM serving GROUP BY ALL
"""

SERVING_VOLUME_BY_NAME_SQL = f"""
WITH {PARSED}
SELECT geographical_location, count(*) AS detections,
       count(DISTINCT geographical_location_oid) AS location_ids
FROM serving GROUP BY geographical_location
"""

SERVING_ROLLUP_SQL = f"""
WITH {PARSED}
SELECT geographical_location, item_name, event_date,
       CAST(bit_count(grouping(geographical_location, item_name, event_date)) AS INTEGER) AS level,
       count(*) AS detections
FROM serving GROUP BY ROLLUP (geographical_location, item_name, event_date)
"""

LATEST_SERVING_SQL = f"""
WITH {PARSED}
SELECT detection_oid, event_time, geographical_location_oid, geographical_location,
       video_camera_oid, item_name
FROM serving ORDER BY event_time DESC, detection_oid DESC LIMIT 100
"""

EVENT_LAG_BY_HOUR_SQL = f"""
WITH {PARSED},
lags AS (
  SELECT timestamp_detected,
         (epoch_us(publish_time) - timestamp_detected * 1000000) / 1e6 AS lag
  FROM valid
)
SELECT make_timestamp((timestamp_detected - timestamp_detected % 3600) * 1000000) AS period_start,
       count(*) AS rows, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 120) AS late_rows,
       (count(*) FILTER (WHERE lag > 120))::DOUBLE / count(*) AS late_share
FROM lags GROUP BY 1
"""

REJECTIONS_BY_REASON_SQL = f"""
WITH {PARSED}
SELECT reason, count(*) AS rows, count(DISTINCT message_id) AS messages FROM parsed GROUP BY reason
"""

DELIVERIES_PER_DETECTION_SQL = f"""
WITH {PARSED}
SELECT detection_oid, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(*) FILTER (WHERE delivery_attempt > 1) AS redeliveries,
       min(publish_time) AS first_publish_time
FROM valid GROUP BY detection_oid
"""

LATE_ARRIVALS_SQL = f"""
WITH {PARSED},
d AS (
  SELECT DISTINCT message_id, delivery_attempt, publish_time, timestamp_detected FROM valid
),
m AS (
  SELECT *, max(timestamp_detected) OVER (
              ORDER BY publish_time, message_id, delivery_attempt
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_s
  FROM d
)
SELECT v.message_id, v.delivery_attempt, v.detection_oid, v.event_time, v.publish_time,
       make_timestamp(m.max_seen_s * 1000000) AS max_seen,
       m.max_seen_s - v.timestamp_detected AS behind_seconds
FROM valid v JOIN m USING (message_id, delivery_attempt)
WHERE m.max_seen_s - m.timestamp_detected > 120
"""

RETENTION_TIERS_SQL = f"""
WITH {PARSED},
raw AS (
  SELECT 'raw' AS layer, CAST(timezone('UTC', publish_time) AS DATE) AS partition_date,
         count(*) AS rows
  FROM detection_messages GROUP BY ALL
),
processed AS (
  SELECT 'processed' AS layer, event_date AS partition_date, count(*) AS rows FROM valid GROUP BY ALL
)
SELECT layer, partition_date,
       CASE WHEN DATE '2026-04-05' - partition_date < 7 THEN 'hot' ELSE 'expired' END AS tier, rows
FROM raw
UNION ALL
SELECT layer, partition_date,
       CASE WHEN DATE '2026-04-05' - partition_date < 30 THEN 'hot'
            WHEN DATE '2026-04-05' - partition_date < 365 THEN 'cold' ELSE 'expired' END AS tier, rows
FROM processed
"""

VALID_MESSAGES_SQL = f"""
WITH {PARSED}
SELECT message_id, publish_time, delivery_attempt, geographical_location_oid, video_camera_oid,
       detection_oid, item_name, timestamp_detected, event_time
FROM valid
"""

NAMED_VALID_MESSAGES_SQL = f"""
WITH {PARSED}
SELECT message_id, publish_time, delivery_attempt, geographical_location_oid, video_camera_oid,
       detection_oid, item_name, timestamp_detected, event_time, geographical_location
FROM named
"""

DEAD_LETTERS_SQL = f"""
WITH {PARSED}
SELECT message_id, publish_time, delivery_attempt, payload, reason FROM parsed WHERE NOT is_valid
"""

STREAM_DUPLICATE_RATE_SQL = f"""
WITH {PARSED}
SELECT count(*) AS valid_rows, count(DISTINCT detection_oid) AS emitted_rows,
       count(*) - count(DISTINCT detection_oid) AS duplicate_rows,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) - count(DISTINCT detection_oid))::DOUBLE / count(*) END AS duplicate_rate,
       CASE WHEN count(*) = 0 THEN FALSE
            ELSE (count(*) - count(DISTINCT detection_oid))::DOUBLE / count(*) > 0.05 END AS over_limit
FROM valid
"""

STREAM_RAW_LAYER_SQL = f"""
SELECT message_id, publish_time, delivery_attempt, detection_oid, is_valid, is_duplicate, ingest_date
FROM ({RAW_LAYER_SQL})
"""

# Rejected payloads with the two known faults mended: an object alone in an array, and an event time
# that came as ``timestamp``. Detections that a valid message carries are left out.
RECOVERED_DETECTIONS_SQL = f"""
WITH {PARSED.strip()},
unpacked AS (
  SELECT message_id, publish_time, delivery_attempt,
         CASE WHEN json_type(payload) = 'ARRAY' AND json_array_length(payload) = 1
              THEN CAST(json_extract(payload, '$[0]') AS VARCHAR) ELSE payload END AS payload
  FROM parsed WHERE NOT is_valid AND json_valid(payload)
),
mended AS (
  SELECT message_id, publish_time, delivery_attempt,
         CASE WHEN json_type(payload) = 'OBJECT' AND {_missing("timestamp_detected")} AND NOT {_missing("timestamp")}
              THEN CAST(json_merge_patch(payload, json_object('timestamp_detected', json_extract(payload, '$.timestamp'))) AS VARCHAR)
              ELSE payload END AS payload
  FROM unpacked
),
fields AS (
  SELECT message_id, publish_time, delivery_attempt,
         CAST(json_extract_string(payload, '$.geographical_location_oid') AS BIGINT) AS geographical_location_oid,
         CAST(json_extract_string(payload, '$.video_camera_oid') AS BIGINT) AS video_camera_oid,
         CAST(json_extract_string(payload, '$.detection_oid') AS BIGINT) AS detection_oid,
         json_extract_string(payload, '$.item_name') AS item_name,
         CAST(json_extract_string(payload, '$.timestamp_detected') AS BIGINT) AS timestamp_detected
  FROM (SELECT *, {_REASON} AS reason FROM mended) WHERE reason = 'valid'
)
SELECT detection_oid, geographical_location_oid, video_camera_oid, item_name, timestamp_detected,
       make_timestamp(timestamp_detected * 1000000) AS event_time,
       CAST(make_timestamp(timestamp_detected * 1000000) AS DATE) AS event_date,
       CASE WHEN l.matched THEN l.name ELSE 'Unknown' END AS geographical_location, message_id, publish_time
FROM fields f LEFT JOIN names l ON f.geographical_location_oid = l.name_oid
WHERE detection_oid NOT IN (SELECT detection_oid FROM valid)
QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY publish_time, message_id, delivery_attempt) = 1
"""

SERVING_WITH_ARCHIVE_SQL = f"""
WITH {PARSED},
archived AS (
  SELECT *, make_timestamp(timestamp_detected * 1000000) AS event_time
  FROM detections
  WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
    AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL
    AND detection_oid NOT IN (SELECT detection_oid FROM valid)
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY timestamp_detected, geographical_location_oid,
                                                                 video_camera_oid, item_name) = 1
)
SELECT * FROM serving
UNION ALL
SELECT detection_oid, geographical_location_oid, video_camera_oid, item_name, timestamp_detected, event_time,
       CAST(event_time AS DATE), CASE WHEN matched THEN name ELSE 'Unknown' END, NULL, NULL
FROM archived LEFT JOIN names ON geographical_location_oid IS NOT DISTINCT FROM name_oid
"""

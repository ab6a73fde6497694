"""Reference SQL for the detection jobs, in DuckDB's dialect.

Each constant states what one job returns, over views named ``detections`` and ``locations``.
The tests run these statements in DuckDB and compare their rows with the Spark jobs.
"""

# Survivor of each detection_oid (NULL ids form one key): earliest event time, then the other
# columns ascending, NULLs last.
_NUMBERED = """
numbered AS (
  SELECT *, row_number() OVER (
           PARTITION BY detection_oid
           ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
                    video_camera_oid NULLS LAST, item_name NULLS LAST) AS copy_no
  FROM detections
),
survivors AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM numbered WHERE copy_no = 1
)"""

# One name per location id: the greatest non-NULL name, matched NULL-safely.
_NAMES = """
names AS (
  SELECT geographical_location_oid AS name_oid, max(geographical_location) AS name, TRUE AS matched
  FROM locations GROUP BY geographical_location_oid
)"""

_RANKED = """
counted AS (
  SELECT geographical_location_oid, item_name, count(*) AS n
  FROM survivors GROUP BY geographical_location_oid, item_name
),
ranked AS (
  SELECT geographical_location_oid,
         CAST(row_number() OVER (PARTITION BY geographical_location_oid
                                 ORDER BY n DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank,
         item_name, n
  FROM counted
)"""

_KEY_COUNTS = """
freqs AS (
  SELECT geographical_location_oid, count(*) AS n FROM survivors GROUP BY geographical_location_oid
),
med AS (
  SELECT count(*) AS keys,
         (list_sort(list(n))[(count(*) // 2) + 1])::BIGINT AS median_count
  FROM freqs HAVING count(*) > 0
),
hot AS (
  SELECT f.geographical_location_oid, f.n, m.median_count
  FROM freqs f, med m WHERE f.n > 3.0 * m.median_count
)"""

FLAGGED_DETECTIONS_SQL = f"""
WITH {_NUMBERED}
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       copy_no = 1 AS is_unique
FROM numbered
"""

ALL_ROWS_UNIQUE_SQL = """
SELECT *, TRUE AS is_unique FROM detections
"""

REPEATED_DETECTION_IDS_SQL = """
SELECT detection_oid, count(*) AS n_records, count(*) - 1 AS n_duplicates
FROM detections GROUP BY detection_oid HAVING count(*) > 1
"""

SURVIVING_DETECTIONS_SQL = f"""
WITH {_NUMBERED}
SELECT * FROM survivors
"""

CONFLICTING_DETECTION_IDS_SQL = f"""
WITH {_NUMBERED},
variants AS (
  SELECT detection_oid, count(*) AS n_records,
         count(DISTINCT (geographical_location_oid, video_camera_oid, item_name)) AS n_variants
  FROM detections GROUP BY detection_oid
)
SELECT v.detection_oid, v.n_records, v.n_variants,
       s.item_name AS kept_item_name, s.geographical_location_oid AS kept_location_oid
FROM variants v JOIN survivors s ON v.detection_oid IS NOT DISTINCT FROM s.detection_oid
WHERE v.n_variants > 1
"""

DUPLICATES_BY_LOCATION_SQL = f"""
WITH {_NUMBERED}
SELECT geographical_location_oid, count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS duplicate_rows,
       (count(*) FILTER (WHERE copy_no > 1))::DOUBLE / count(*) AS duplicate_rate
FROM numbered GROUP BY geographical_location_oid
"""

DUPLICATE_RATE_BY_HOUR_SQL = f"""
WITH {_NUMBERED}
SELECT make_timestamp((timestamp_detected - timestamp_detected % 3600) * 1000000) AS period_start,
       count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS duplicate_rows,
       (count(*) FILTER (WHERE copy_no > 1))::DOUBLE / count(*) AS duplicate_rate,
       (count(*) FILTER (WHERE copy_no > 1))::DOUBLE / count(*) > 0.05 AS over_limit
FROM numbered GROUP BY 1
"""

DUPLICATE_RATE_BY_DAY_SQL = f"""
WITH {_NUMBERED}
SELECT CAST(make_timestamp((timestamp_detected - timestamp_detected % 86400) * 1000000) AS DATE)
         AS period_date,
       count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS duplicate_rows,
       (count(*) FILTER (WHERE copy_no > 1))::DOUBLE / count(*) AS duplicate_rate,
       (count(*) FILTER (WHERE copy_no > 1))::DOUBLE / count(*) > 0.05 AS over_limit
FROM numbered GROUP BY 1
"""

DETECTIONS_AS_DECLARED_SQL = """
SELECT CAST(geographical_location_oid AS BIGINT) AS geographical_location_oid,
       CAST(video_camera_oid AS BIGINT) AS video_camera_oid,
       CAST(detection_oid AS BIGINT) AS detection_oid,
       CAST(item_name AS VARCHAR) AS item_name,
       CAST(timestamp_detected AS BIGINT) AS timestamp_detected
FROM detections
"""

DETECTION_NULLS_PER_COLUMN_SQL = """
SELECT * FROM (VALUES
  ('geographical_location_oid', 'bigint',
   (SELECT count(*) FROM detections WHERE geographical_location_oid IS NULL)),
  ('video_camera_oid', 'bigint', (SELECT count(*) FROM detections WHERE video_camera_oid IS NULL)),
  ('detection_oid', 'bigint', (SELECT count(*) FROM detections WHERE detection_oid IS NULL)),
  ('item_name', 'string', (SELECT count(*) FROM detections WHERE item_name IS NULL)),
  ('timestamp_detected', 'bigint', (SELECT count(*) FROM detections WHERE timestamp_detected IS NULL))
) AS t(column_name, declared_type, null_rows)
"""
DETECTION_NULLS_PER_COLUMN_SQL = (
    "SELECT column_name, declared_type, null_rows, null_rows = 0 AS passed FROM ("
    + DETECTION_NULLS_PER_COLUMN_SQL
    + ")"
)

TOP_ITEMS_BY_LOCATION_NAME_SQL = f"""
WITH {_NUMBERED}, {_NAMES}, {_RANKED}
SELECT CASE WHEN l.matched THEN l.name ELSE 'Unknown' END AS geographical_location,
       r.item_rank, r.item_name
FROM ranked r
LEFT JOIN names l ON r.geographical_location_oid IS NOT DISTINCT FROM l.name_oid
WHERE r.item_rank <= 10
"""

TOP_ITEMS_BY_LOCATION_NAME_CSV_SQL = f"""
SELECT geographical_location, CAST(item_rank AS VARCHAR) AS item_rank, item_name
FROM ({TOP_ITEMS_BY_LOCATION_NAME_SQL})
"""

TOP_ITEMS_BY_LOCATION_NAME_JSON_SQL = f"""
SELECT geographical_location, CAST(item_rank AS BIGINT) AS item_rank, item_name
FROM ({TOP_ITEMS_BY_LOCATION_NAME_SQL})
"""

TOP_ITEMS_BY_LOCATION_NAME_TWICE_SQL = f"""
SELECT * FROM ({TOP_ITEMS_BY_LOCATION_NAME_SQL})
UNION ALL
SELECT * FROM ({TOP_ITEMS_BY_LOCATION_NAME_SQL})
"""

TOP_ITEMS_BY_LOCATION_AND_DAY_SQL = f"""
WITH {_NUMBERED}, {_NAMES},
dated AS (
  SELECT *, CAST(make_timestamp((timestamp_detected - timestamp_detected % 86400) * 1000000) AS DATE)
              AS event_date
  FROM survivors
),
counted AS (
  SELECT geographical_location_oid, event_date, item_name, count(*) AS n
  FROM dated GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY geographical_location_oid, event_date
                                    ORDER BY n DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM counted
)
SELECT CASE WHEN l.matched THEN l.name ELSE 'Unknown' END AS geographical_location,
       r.event_date, r.item_rank, r.item_name
FROM ranked r
LEFT JOIN names l ON r.geographical_location_oid IS NOT DISTINCT FROM l.name_oid
WHERE r.item_rank <= 10
"""

SURVIVOR_COUNTS_SQL = f"""
WITH {_NUMBERED}
SELECT geographical_location_oid, item_name, count(*) AS n
FROM survivors GROUP BY geographical_location_oid, item_name
"""

RANKED_ITEMS_SQL = f"""
WITH {_NUMBERED}, {_RANKED}
SELECT geographical_location_oid, item_rank, item_name, n FROM ranked
"""

TOP_TEN_WITH_COUNTS_SQL = f"""
WITH {_NUMBERED}, {_RANKED}
SELECT geographical_location_oid, item_rank, item_name, n FROM ranked WHERE item_rank <= 10
"""

TOP_TEN_ITEMS_SQL = f"""
WITH {_NUMBERED}, {_RANKED}
SELECT geographical_location_oid, item_rank, item_name FROM ranked WHERE item_rank <= 10
"""

TOP_TEN_ITEMS_PER_CAMERA_SQL = f"""
WITH {_NUMBERED},
counted AS (
  SELECT video_camera_oid, item_name, count(*) AS n FROM survivors GROUP BY ALL
),
ranked AS (
  SELECT video_camera_oid,
         CAST(row_number() OVER (PARTITION BY video_camera_oid
                                 ORDER BY n DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank,
         item_name
  FROM counted
)
SELECT * FROM ranked WHERE item_rank <= 10
"""

TOP_TEN_ITEMS_ALL_ROWS_SQL = """
WITH counted AS (
  SELECT geographical_location_oid, item_name, count(*) AS n FROM detections GROUP BY ALL
),
ranked AS (
  SELECT geographical_location_oid,
         CAST(row_number() OVER (PARTITION BY geographical_location_oid
                                 ORDER BY n DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank,
         item_name, n
  FROM counted
)
SELECT * FROM ranked WHERE item_rank <= 10
"""

LOCATION_NAME_PER_ID_SQL = """
SELECT geographical_location_oid, max(geographical_location) AS geographical_location
FROM locations GROUP BY geographical_location_oid
"""

DETECTIONS_WITH_NAMES_SQL = f"""
WITH {_NAMES}
SELECT d.*, CASE WHEN l.matched THEN l.name ELSE 'Unknown' END AS geographical_location
FROM detections d LEFT JOIN names l ON d.geographical_location_oid IS NOT DISTINCT FROM l.name_oid
"""

UNMATCHED_LOCATION_IDS_SQL = """
SELECT geographical_location_oid, count(*) AS rows, count(DISTINCT detection_oid) AS detections,
       count(DISTINCT video_camera_oid) AS cameras
FROM detections d
WHERE NOT EXISTS (SELECT 1 FROM locations l
                  WHERE l.geographical_location_oid IS NOT DISTINCT FROM d.geographical_location_oid)
GROUP BY geographical_location_oid
"""

REPEATED_LOCATION_IDS_SQL = """
SELECT geographical_location_oid, count(*) AS n_rows, count(DISTINCT geographical_location) AS n_names,
       max(geographical_location) AS chosen_name
FROM locations GROUP BY geographical_location_oid HAVING count(*) > 1
"""

SURVIVORS_PER_LOCATION_SQL = f"""
WITH {_NUMBERED}
SELECT geographical_location_oid, count(*) AS n FROM survivors GROUP BY geographical_location_oid
"""

UPPER_MEDIAN_SURVIVORS_SQL = f"""
WITH {_NUMBERED}, {_KEY_COUNTS}
SELECT keys, median_count FROM med
"""

HOT_LOCATIONS_SQL = f"""
WITH {_NUMBERED}, {_KEY_COUNTS}
SELECT geographical_location_oid, n, median_count FROM hot
"""

HOT_LOCATION_SURVIVORS_SQL = f"""
WITH {_NUMBERED}, {_KEY_COUNTS}
SELECT s.* FROM survivors s
WHERE EXISTS (SELECT 1 FROM hot h
              WHERE h.geographical_location_oid IS NOT DISTINCT FROM s.geographical_location_oid)
"""

OTHER_LOCATION_SURVIVORS_SQL = f"""
WITH {_NUMBERED}, {_KEY_COUNTS}
SELECT s.* FROM survivors s
WHERE NOT EXISTS (SELECT 1 FROM hot h
                  WHERE h.geographical_location_oid IS NOT DISTINCT FROM s.geographical_location_oid)
"""

HOT_LOCATION_ITEM_COUNTS_SQL = f"""
WITH {_NUMBERED}, {_KEY_COUNTS}
SELECT s.geographical_location_oid, s.item_name, count(*) AS n FROM survivors s
WHERE EXISTS (SELECT 1 FROM hot h
              WHERE h.geographical_location_oid IS NOT DISTINCT FROM s.geographical_location_oid)
GROUP BY ALL
"""

HOT_LOCATION_REPORT_SQL = f"""
WITH {_NUMBERED}, {_KEY_COUNTS}, {_NAMES}
SELECT h.geographical_location_oid,
       CASE WHEN l.matched THEN l.name ELSE 'Unknown' END AS geographical_location,
       h.n, h.n::DOUBLE / (SELECT sum(n) FROM freqs) AS share, h.n::DOUBLE / h.median_count AS ratio
FROM hot h LEFT JOIN names l ON h.geographical_location_oid IS NOT DISTINCT FROM l.name_oid
"""

QUARANTINED_DETECTIONS_SQL = """
WITH unnamed AS (
  SELECT geographical_location_oid AS oid FROM locations
  WHERE geographical_location_oid IS NOT NULL
  GROUP BY geographical_location_oid HAVING count(geographical_location) = 0
),
judged AS (
  SELECT d.*, CASE WHEN geographical_location_oid IS NULL THEN 'null_geographical_location_oid'
                   WHEN video_camera_oid IS NULL THEN 'null_video_camera_oid'
                   WHEN detection_oid IS NULL THEN 'null_detection_oid'
                   WHEN item_name IS NULL THEN 'null_item_name'
                   WHEN timestamp_detected IS NULL THEN 'null_timestamp_detected'
                   WHEN geographical_location_oid IN (SELECT oid FROM unnamed) THEN 'unnamed_location' END AS reason
  FROM detections d
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

CAMERA_OUTAGES_SQL = f"""
WITH {_NUMBERED},
steps AS (
  SELECT *, lag(timestamp_detected) OVER (PARTITION BY video_camera_oid ORDER BY timestamp_detected) AS before
  FROM survivors
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_camera_oid
                               ORDER BY timestamp_detected - before DESC NULLS LAST, before) AS gap_no
  FROM steps
)
SELECT video_camera_oid, count(*) AS detections, min(timestamp_detected) AS first_seen,
       max(timestamp_detected) AS last_seen,
       max(CASE WHEN gap_no = 1 AND timestamp_detected > before THEN timestamp_detected - before END) AS longest_gap_seconds,
       max(CASE WHEN gap_no = 1 AND timestamp_detected > before THEN before END) AS gap_start,
       (SELECT max(timestamp_detected) FROM survivors) - max(timestamp_detected) AS silent_seconds
FROM ranked WHERE video_camera_oid IS NOT NULL GROUP BY video_camera_oid
"""

CAMERA_MIX_SHIFT_SQL = f"""
WITH {_NUMBERED},
items AS (
  SELECT coalesce(video_camera_oid, -1) AS camera, video_camera_oid,
         DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400) AS INTEGER) AS event_date,
         coalesce('=' || item_name, '') AS item, count(*) AS n
  FROM survivors GROUP BY ALL
),
days AS (
  SELECT camera, video_camera_oid, event_date, CAST(sum(n) AS BIGINT) AS detections FROM items GROUP BY ALL
),
steps AS (
  SELECT *, lag(event_date) OVER w AS previous_date, lag(detections) OVER w AS previous_detections
  FROM days WINDOW w AS (PARTITION BY camera ORDER BY event_date)
),
shares AS (
  SELECT s.camera, s.event_date, i.item, i.n / s.detections AS share
  FROM steps s JOIN items i ON s.camera = i.camera AND s.event_date = i.event_date
  UNION ALL
  SELECT s.camera, s.event_date, i.item, -i.n / s.previous_detections
  FROM steps s JOIN items i ON s.camera = i.camera AND s.previous_date = i.event_date
),
moved AS (SELECT camera, event_date, abs(sum(share)) AS apart FROM shares GROUP BY camera, event_date, item)
SELECT s.video_camera_oid, s.event_date, s.previous_date, s.detections, s.previous_detections,
       sum(m.apart) / 2 AS shift
FROM steps s JOIN moved m ON s.camera = m.camera AND s.event_date = m.event_date
WHERE s.previous_date IS NOT NULL GROUP BY ALL
"""

TOP_TEN_ITEMS_BY_CAMERA_AND_DAY_SQL = f"""
WITH {_NUMBERED},
counted AS (
  SELECT video_camera_oid, item_name, count(*) AS n,
         CAST(make_timestamp((timestamp_detected - timestamp_detected % 86400) * 1000000) AS DATE) AS event_date
  FROM survivors GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY video_camera_oid, event_date
                                    ORDER BY n DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM counted
)
SELECT video_camera_oid, event_date, item_rank, item_name, n FROM ranked WHERE item_rank <= 10
"""

# chr(160) is the no-break space.
ITEM_NAME_VARIANTS_SQL = f"""
WITH {_NUMBERED},
labels AS (
  SELECT lower(replace(replace(item_name, ' ', ''), chr(160), '')) AS variant_key, item_name,
         count(*) AS rows, count(*) FILTER (WHERE copy_no = 1) AS detections
  FROM numbered WHERE item_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM labels QUALIFY count(*) OVER (PARTITION BY variant_key) > 1
"""

SHARED_LOCATION_NAMES_SQL = f"""
WITH {_NUMBERED},
{_NAMES.strip()},
ids AS (
  SELECT geographical_location_oid FROM detections UNION SELECT geographical_location_oid FROM locations
),
volumes AS (SELECT geographical_location_oid AS oid, count(*) AS n FROM survivors GROUP BY oid),
named AS (
  SELECT CASE WHEN matched THEN name ELSE 'Unknown' END AS geographical_location, geographical_location_oid,
         coalesce(n, 0) AS detections
  FROM ids LEFT JOIN names ON geographical_location_oid IS NOT DISTINCT FROM name_oid
           LEFT JOIN volumes ON geographical_location_oid IS NOT DISTINCT FROM oid
)
SELECT * FROM named WHERE geographical_location IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY geographical_location) > 1
"""

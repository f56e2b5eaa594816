"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

Each statement describes what a stream leaves behind after taking every
notice of ``file_arrivals`` over ``landed_lines``; the tests compare the
streaming jobs with them.
"""

from tripflow.plans.cleaning import cleaned_trips_sql
from tripflow.plans.dimensions import DIM_LOCATIONS_SQL
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.sources.landed import CLASSIFIED_LINES_SQL, LOAD_TRIP_FILES_SQL

_RAW = ", ".join(f'l."{c}"' for c in RAW_TRIP_COLUMNS)

FIRST_NOTICES_SQL = """
SELECT file_key, etag, arg_min(arrival_id, (arrived_at, arrival_id)) AS arrival_id,
       MIN((arrived_at, arrival_id)) AS first_notice
FROM file_arrivals GROUP BY 1, 2
"""

LOAD_ON_ARRIVAL_SQL = f"""
SELECT n.arrival_id, l.file_key, l.etag, l.line_no, {_RAW}
FROM ({LOAD_TRIP_FILES_SQL}) l JOIN ({FIRST_NOTICES_SQL}) n USING (file_key, etag)
"""

_GOOD = f"""
(SELECT c.* FROM ({CLASSIFIED_LINES_SQL}) c
 JOIN ({FIRST_NOTICES_SQL}) n USING (file_key, etag) WHERE c.reason IS NULL) AS good
"""

STREAM_CLEAN_TRIPS_SQL = cleaned_trips_sql(_GOOD, keep="file_key, etag, line_no,")

STREAM_LOAD_MONITOR_SQL = f"""
WITH n AS ({FIRST_NOTICES_SQL}),
c AS ({CLASSIFIED_LINES_SQL}),
cl AS ({STREAM_CLEAN_TRIPS_SQL})
SELECT n.file_key, n.etag, n.arrival_id,
    (SELECT COUNT(*) FROM c WHERE c.file_key = n.file_key AND c.etag = n.etag
       AND c.reason IS DISTINCT FROM 'field_count') AS loaded_lines,
    (SELECT COUNT(*) FROM c WHERE c.file_key = n.file_key AND c.etag = n.etag
       AND c.reason = 'field_count') AS rejected_lines,
    (SELECT COUNT(*) FROM c WHERE c.file_key = n.file_key AND c.etag = n.etag
       AND c.reason IS NOT NULL) AS quarantined_lines,
    (SELECT COUNT(*) FROM cl WHERE cl.file_key = n.file_key AND cl.etag = n.etag) AS cleaned_rows
FROM n
"""

STREAM_ZONE_REVENUE_SQL = f"""
SELECT dl.zone AS pick_up_zone, COUNT(*) AS trips,
       CAST(SUM(CAST(c.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM ({STREAM_CLEAN_TRIPS_SQL}) c JOIN ({DIM_LOCATIONS_SQL}) dl ON dl.location_id = c.pu_location_id
GROUP BY 1
"""

STREAM_HOURLY_ZONE_WINDOWS_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (ORDER BY first_notice) AS step FROM ({FIRST_NOTICES_SQL})),
r AS (
    SELECT c.*, n.step FROM ({STREAM_CLEAN_TRIPS_SQL}) c JOIN n USING (file_key, etag)
    WHERE c.pick_up_datetime <= c.ingestion_time
),
s AS (SELECT step, MAX(pick_up_datetime) AS step_max FROM r GROUP BY 1),
w AS (
    SELECT n.step, (SELECT MAX(step_max) FROM s WHERE s.step < n.step) - INTERVAL 24 HOUR AS watermark
    FROM n
)
SELECT pu_location_id, date_trunc('hour', pick_up_datetime) AS window_start, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) AS revenue
FROM r JOIN w USING (step)
WHERE w.watermark IS NULL OR r.pick_up_datetime >= w.watermark
GROUP BY 1, 2
"""

WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
               PARTITION BY anonymous_id ORDER BY event_timestamp, event_id) AS gap
    FROM stitched_events
    WHERE tracked
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (
               PARTITION BY anonymous_id ORDER BY event_timestamp, event_id) AS session_no
    FROM gaps
)
SELECT *, min(event_timestamp) OVER visit AS session_start, row_number() OVER visit AS event_no
FROM numbered
WINDOW visit AS (PARTITION BY anonymous_id, session_no ORDER BY event_timestamp, event_id)

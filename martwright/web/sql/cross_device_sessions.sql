WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
               PARTITION BY resolved_email ORDER BY event_timestamp) AS gap
    FROM stitched_events
    WHERE resolved_email IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
               PARTITION BY resolved_email ORDER BY event_timestamp) AS session_no
    FROM gaps
)
SELECT resolved_email AS customer_email, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end, count(*) AS event_count,
       count(*) FILTER (resolution <> 'own') AS stitched_count,
       count(DISTINCT anonymous_id) AS device_count, bool_or(buys) AS converted
FROM numbered
GROUP BY resolved_email, session_no

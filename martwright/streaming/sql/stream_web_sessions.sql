SELECT anonymous_id, session_start, max(event_timestamp) AS session_end, count(*) AS event_count,
       bool_or(buys) AS converted,
       last(e.customer_email ORDER BY event_no) FILTER (resolution = 'own') AS customer_email
FROM session_events e
GROUP BY anonymous_id, session_start

SELECT anonymous_id, session_start, max(event_timestamp) AS session_end,
       last(resolved_email ORDER BY event_no) AS customer_email, count(*) AS event_count,
       count(DISTINCT page_url) AS page_count, first(page_url ORDER BY event_no) AS landing_url,
       bool_or(buys) AS converted
FROM session_events
GROUP BY anonymous_id, session_start

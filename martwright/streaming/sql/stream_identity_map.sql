SELECT anonymous_id, min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
       min(event_timestamp) FILTER (known) AS identified_at,
       first(customer_email ORDER BY event_timestamp, event_id) FILTER (known) AS first_email,
       last(customer_email ORDER BY event_timestamp, event_id) FILTER (known) AS latest_email
FROM (SELECT *, customer_email IS NOT NULL AS known FROM distinct_events WHERE tracked)
GROUP BY anonymous_id

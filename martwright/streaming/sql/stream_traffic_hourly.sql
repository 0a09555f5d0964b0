SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, count(*) AS event_count,
       count(customer_email) AS identified_count, count(DISTINCT anonymous_id) AS visitor_count
FROM distinct_events
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2

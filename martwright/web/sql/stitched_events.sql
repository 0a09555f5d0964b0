SELECT *, coalesce(customer_email, earlier, later) AS resolved_email,
       CASE WHEN customer_email IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS resolution
FROM (
    SELECT *, if(tracked, last_value(customer_email IGNORE NULLS) OVER onward, NULL) AS earlier,
           if(tracked, last_value(customer_email IGNORE NULLS) OVER reverse, NULL) AS later
    FROM distinct_events
    WINDOW onward AS (PARTITION BY anonymous_id, tracked ORDER BY event_timestamp, event_id),
           reverse AS (PARTITION BY anonymous_id, tracked
                       ORDER BY event_timestamp DESC, event_id DESC)
)

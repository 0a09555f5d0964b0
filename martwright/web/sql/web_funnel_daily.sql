SELECT session_start::DATE AS session_date, count(*) AS session_count,
       count(*) FILTER (steps LIKE '%1%') AS viewed,
       count(*) FILTER (steps LIKE '%1%2%') AS carted,
       count(*) FILTER (steps LIKE '%1%2%3%') AS checked_out,
       count(*) FILTER (steps LIKE '%1%2%3%4%') AS purchased
FROM (
    SELECT session_start, string_agg(
        list_position(['page_view', 'add_to_cart', 'checkout_start', 'checkout_complete'],
                      event_type)::VARCHAR, '' ORDER BY event_no) AS steps
    FROM session_events
    GROUP BY anonymous_id, session_start
)
GROUP BY 1

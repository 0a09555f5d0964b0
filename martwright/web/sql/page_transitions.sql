SELECT from_path, to_path, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (
    SELECT path AS from_path,
           lead(path) OVER (PARTITION BY anonymous_id, session_no ORDER BY event_no) AS to_path
    FROM session_events
    WHERE page_url IS NOT NULL
)
GROUP BY from_path, to_path

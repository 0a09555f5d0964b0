-- The moves from which each page's purchase probability is solved.
WITH events AS (
    SELECT *, min(event_no) FILTER (buys) OVER (PARTITION BY anonymous_id, session_no) AS bought_no
    FROM session_events
), moves AS (
    SELECT path, bought_no,
           lead(path) OVER (PARTITION BY anonymous_id, session_no ORDER BY event_no) AS next_path
    FROM events
    WHERE page_url IS NOT NULL AND (bought_no IS NULL OR event_no < bought_no)
)
SELECT path, next_path, next_path IS NULL AND bought_no IS NOT NULL AS to_purchase,
       count(*) AS move_count
FROM moves
GROUP BY ALL

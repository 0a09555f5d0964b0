SELECT DISTINCT *, anonymous_id IS NOT NULL AND event_timestamp IS NOT NULL AS tracked,
       event_type IS NOT DISTINCT FROM 'checkout_complete' AS buys,
       regexp_extract(page_url, '^[^?#]*') AS path
FROM stg_web_events

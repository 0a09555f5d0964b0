SELECT DISTINCT *, event_timestamp::DATE AS event_date
FROM stg_web_events
WHERE event_timestamp IS NOT NULL

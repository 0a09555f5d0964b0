SELECT event_id, anonymous_id, nullif(clean_email(customer_email), '') AS customer_email,
       event_type, read_time(event_timestamp) AS event_timestamp, session_id, page_url
FROM raw_web_events

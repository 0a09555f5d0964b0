SELECT fields[1] AS event_id, fields[2] AS anonymous_id, fields[3] AS customer_email,
       fields[4] AS event_type, fields[5] AS event_timestamp, fields[6] AS session_id,
       fields[7] AS page_url
FROM csv_verdicts
WHERE source_table = 'raw_web_events' AND reject_reason IS NULL

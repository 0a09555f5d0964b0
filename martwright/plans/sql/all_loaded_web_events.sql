SELECT f[1] AS event_id, f[2] AS anonymous_id, f[3] AS customer_email, f[4] AS event_type,
       f[5] AS event_timestamp, f[6] AS session_id, f[7] AS page_url
FROM (SELECT fields AS f FROM csv_verdicts
      WHERE source_table = 'raw_web_events' AND reject_reason IS NULL)

SELECT event_id, anonymous_id, event_timestamp, session_no, session_start, event_no
FROM session_events

SELECT event_id, anonymous_id, event_timestamp, resolved_email, resolution FROM stitched_events

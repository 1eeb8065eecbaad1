SELECT DISTINCT event_id, ts, log_group, log_stream, message
FROM log_events
WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00Z' AND contains(message, 'ERROR')

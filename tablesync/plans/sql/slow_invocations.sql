-- uses: log_lines
SELECT event_id, ts, log_group, runtime.id AS request_id, duration_ms
FROM log_lines WHERE duration_ms > 1000
ORDER BY duration_ms DESC, event_id

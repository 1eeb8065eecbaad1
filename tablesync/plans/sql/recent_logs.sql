SELECT (row_number() OVER (ORDER BY ts DESC, event_id DESC))::INTEGER AS row_no, event_id, ts, message
FROM (SELECT DISTINCT * FROM log_events)
QUALIFY row_no <= 50

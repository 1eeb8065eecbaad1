SELECT (row_number() OVER (ORDER BY ts DESC, event_id DESC))::INTEGER AS row_no,
    event_id, ts, log_group, log_stream, message
FROM (SELECT DISTINCT * FROM log_events WHERE contains(message, 'ERROR'))
QUALIFY row_no <= 100

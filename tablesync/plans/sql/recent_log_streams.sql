SELECT log_group, log_stream, min(ts) AS first_event_at, max(ts) AS last_event_at,
    count(DISTINCT event_id) AS events
FROM log_events
GROUP BY ALL
ORDER BY last_event_at DESC, log_group, log_stream

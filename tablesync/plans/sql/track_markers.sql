WITH starts AS (
    SELECT execution_id, min(ts) FILTER (state = 'STARTED') AS started_at
    FROM status_events WHERE kind = 'marker' GROUP BY ALL
), ends AS (
    SELECT * FROM status_events WHERE kind = 'marker' AND state IN ('COMPLETED', 'FAILED')
)
SELECT s.execution_id, started_at, ts AS ended_at,
    CASE WHEN state IS NOT NULL THEN state WHEN started_at IS NULL THEN 'NO_START'
         WHEN started_at < TIMESTAMPTZ '2024-01-30 23:45:00Z' THEN 'TIMED_OUT' ELSE 'STARTED' END AS status
FROM starts s
LEFT JOIN ends e ON e.execution_id = s.execution_id
    AND epoch_us(ts) BETWEEN epoch_us(started_at) AND epoch_us(started_at) + 900000000
QUALIFY row_number() OVER (PARTITION BY s.execution_id ORDER BY ts, event_id) = 1

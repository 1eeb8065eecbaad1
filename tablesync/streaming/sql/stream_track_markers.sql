WITH markers AS (
    SELECT DISTINCT * FROM status_events
    WHERE kind = 'marker' AND epoch_us(received_at) - epoch_us(ts) <= 600000000
)
SELECT s.event_id, s.execution_id, s.ts AS started_at, e.ts AS ended_at, coalesce(e.state, 'TIMED_OUT') AS status
FROM (FROM markers WHERE state = 'STARTED') s
LEFT JOIN (FROM markers WHERE state IN ('COMPLETED', 'FAILED')) e
    ON e.execution_id = s.execution_id AND epoch_us(e.ts) BETWEEN epoch_us(s.ts) AND epoch_us(s.ts) + 900000000
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.ts, e.event_id) = 1

-- uses: runs
WITH mentions AS (
    SELECT DISTINCT *, regexp_extract(message, ' run_id=([^, \t\r\n]*)', 1) AS run_id,
        regexp_matches(message, '^\[(ERROR|CRITICAL)\]') AS is_error
    FROM log_events WHERE contains(message, ' run_id=')
), last_errors AS (
    SELECT * FROM mentions WHERE is_error
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT run_id, job_id, status,
    (SELECT count(*) FROM mentions m WHERE m.run_id = r.run_id) AS log_lines,
    (SELECT count(*) FROM mentions m WHERE m.run_id = r.run_id AND m.is_error) AS error_lines,
    ts AS last_error_at, log_group AS last_error_group, message AS last_error_message
FROM runs r LEFT JOIN last_errors USING (run_id)
WHERE status IN ('FAILED', 'TRIGGER_FAILED')

-- uses: versions, runs
SELECT e.execution_id, r.job_id, r.job_type, max(v.start_time) AS mark,
    (floor(epoch(e.started_at)) - epoch(max(v.started)))::BIGINT AS lookback_seconds
FROM executions e
JOIN runs r ON r.run_id = e.run_id AND r.job_id IS NOT NULL AND r.job_type IS NOT NULL
LEFT JOIN (FROM versions WHERE status = 'COMPLETED' AND started IS NOT NULL) v
    ON v.job_id = r.job_id AND v.job_type = r.job_type AND v.updated <= e.started_at
GROUP BY e.execution_id, e.started_at, r.job_id, r.job_type

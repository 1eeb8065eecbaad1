-- uses: runs
SELECT run_id, job_id, job_type, coalesce(heard, started) AS last_seen,
    1706659200 - epoch(last_seen)::BIGINT AS silent_seconds,
    coalesce(silent_seconds > 300, true) AS stalled,
    coalesce(1706659200 - epoch(started) > 86400, false) AS overdue
FROM runs WHERE status = 'RUNNING' AND (stalled OR overdue)

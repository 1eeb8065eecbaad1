-- uses: runs
SELECT run_id, last_updated_time, job_id, job_type, trigger_type, status, start_time, end_time,
    last_heartbeat_time, error,
    (SELECT count(DISTINCT last_updated_time) FROM job_runs v WHERE v.run_id = runs.run_id) AS versions
FROM runs

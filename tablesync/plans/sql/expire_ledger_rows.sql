SELECT run_id, last_updated_time, status, delete_at
FROM job_runs
WHERE delete_at IS NULL OR delete_at = 0 OR delete_at >= 1706659200

-- uses: runs
SELECT run_id, last_updated_time, job_id, job_type, status, start_time, end_time, last_heartbeat_time FROM runs

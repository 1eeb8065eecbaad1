-- uses: runs
SELECT run_id, r.job_id, r.job_type,
    CASE WHEN c.job_id IS NULL THEN 'no_config'
         WHEN NOT enabled THEN 'disabled'
         WHEN concurrent_runs_enabled THEN 'start'
         WHEN EXISTS (FROM runs o WHERE o.job_id = r.job_id AND o.job_type = r.job_type
                      AND o.status = 'RUNNING') THEN 'already_running'
         WHEN row_number() OVER (PARTITION BY r.job_id, r.job_type ORDER BY last_updated_time, run_id) > 1
             THEN 'queued'
         ELSE 'start' END AS decision
FROM runs r LEFT JOIN job_configs c ON c.job_id = r.job_id AND c.job_type = r.job_type
WHERE status = 'WAITING'

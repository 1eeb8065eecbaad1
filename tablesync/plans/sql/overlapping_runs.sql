-- uses: runs
WITH active AS (
    SELECT run_id, job_id, job_type, start_time, started,
        if(status = 'RUNNING', TIMESTAMPTZ '2024-01-31 00:00:00Z', ended) AS finish
    FROM runs JOIN job_configs USING (job_id, job_type)
    WHERE concurrent_runs_enabled IS NOT TRUE AND finish > started
)
SELECT r.run_id, r.job_id, r.job_type, r.start_time, count(*) AS active_before
FROM active r JOIN active o ON o.job_id = r.job_id AND o.job_type = r.job_type
    AND (o.start_time, o.run_id) < (r.start_time, r.run_id) AND o.finish > r.started
GROUP BY ALL

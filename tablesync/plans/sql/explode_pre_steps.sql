-- uses: runs, steps
SELECT run_id, step_no::INTEGER AS step_no, step_type,
    CASE WHEN step_type IN ('change_since_append', 'ddb_config_pull') THEN 'known'
         WHEN step_type IS NOT NULL THEN 'unknown' ELSE 'invalid' END AS label
FROM runs JOIN steps USING (job_id, job_type)

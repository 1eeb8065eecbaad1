-- Each execution with the version that it means and that version's config.
-- uses: versions, runs
SELECT e.execution_id, e.started_at, e.run_id, e.launch,
    nullif(e.last_updated_time, '') AS asked_time,
    v.last_updated_time AS version_time, v.job_id, v.job_type, v.status,
    c.job_id IS NOT NULL AS has_config,
    coalesce(c.job_id <> '' AND c.job_type <> '', false) AS resolved,
    c.job_runner, c.job_param
FROM executions e
LEFT JOIN runs r ON r.run_id = e.run_id
LEFT JOIN versions v ON v.run_id = nullif(e.run_id, '')
    AND v.last_updated_time = coalesce(nullif(e.last_updated_time, ''), r.last_updated_time)
LEFT JOIN job_configs c ON c.job_id = v.job_id AND c.job_type = v.job_type

-- uses: requests
SELECT execution_id, coalesce(nullif(r.run_id, ''), '<missing>') AS run_id, version_time,
    coalesce(nullif(r.job_id, ''), '<unknown>') AS job_id, job_type, status,
    if(resolved, job_runner.type, NULL) AS runner_type,
    if(resolved, job_param, NULL) AS job_param,
    CASE WHEN coalesce(r.run_id, '') = '' THEN 'missing_run_id'
         WHEN version_time IS NULL THEN if(asked_time IS NULL, 'run_not_found', 'version_not_found')
         WHEN coalesce(r.job_id, '') = '' OR coalesce(job_type, '') = '' THEN 'missing_job_key'
         WHEN NOT has_config THEN 'config_not_found' END AS resolve_error,
    if(resolved, 'SUCCESS', 'FAILED') AS audit_status
FROM requests r

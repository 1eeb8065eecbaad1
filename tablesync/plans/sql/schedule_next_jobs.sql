-- uses: runs
WITH entries AS (
    SELECT DISTINCT run_id AS parent_run_id, unnest(next_jobs) AS child
    FROM runs JOIN job_configs USING (job_id, job_type)
    WHERE status IN ('COMPLETED', 'SUCCESS')
), children AS (
    SELECT parent_run_id, child.id AS job_id, child.type AS job_type,
        CASE WHEN EXISTS (FROM job_runs r WHERE r.job_id = child.id AND r.job_type = child.type
                          AND r.custom_attributes['parent_run_id'] = parent_run_id) THEN 'exists'
             WHEN EXISTS (FROM job_configs c WHERE c.job_id = child.id AND c.job_type = child.type)
                 THEN 'scheduled'
             ELSE 'no_config' END AS outcome
    FROM entries WHERE child.id IS NOT NULL AND child.type IS NOT NULL
)
SELECT *,
    if(outcome = 'scheduled', 'run-' || md5(to_json(struct_pack(parent_run_id, job_id, job_type))), NULL)
        AS child_run_id,
    if(outcome = 'scheduled', 'WAITING', NULL) AS status,
    if(outcome = 'scheduled', '2024-01-31T00:00:00Z', NULL) AS last_updated_time
FROM children

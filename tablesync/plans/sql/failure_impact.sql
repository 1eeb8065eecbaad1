-- uses: runs, closure
WITH last_finished AS (
    SELECT * FROM runs WHERE status IN ('COMPLETED', 'SUCCESS', 'FAILED', 'TRIGGER_FAILED')
    QUALIFY row_number() OVER (PARTITION BY job_id, job_type ORDER BY last_updated_time DESC, run_id DESC) = 1
)
SELECT child_id AS job_id, child_type AS job_type,
    count(*) OVER (PARTITION BY child_id, child_type) AS failing_upstream,
    c.job_id AS cause_job_id, c.job_type AS cause_job_type, hops
FROM closure c JOIN last_finished f ON f.job_id = c.job_id AND f.job_type = c.job_type
WHERE status IN ('FAILED', 'TRIGGER_FAILED') AND (c.job_id, c.job_type) <> (child_id, child_type)
QUALIFY row_number() OVER (PARTITION BY child_id, child_type ORDER BY hops, c.job_id, c.job_type) = 1

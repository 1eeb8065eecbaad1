-- uses: versions
WITH checked AS (
    SELECT *, CASE WHEN run_id = '' THEN 'run_id' WHEN last_updated_time = '' THEN 'last_updated_time'
                   WHEN coalesce(job_id, '') = '' THEN 'job_id'
                   WHEN coalesce(job_type, '') = '' THEN 'job_type' END AS failed_field
    FROM versions
)
SELECT run_id, last_updated_time, failed_field IS NULL AS accepted, failed_field FROM checked

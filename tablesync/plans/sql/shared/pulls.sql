-- The side tables that each job asks for, and its row in them.
-- uses: steps
WITH named AS (
    SELECT job_id, job_type, step_no, unnest(json_extract(step, '$.tables[*]')) AS entry
    FROM steps WHERE step_type = 'ddb_config_pull'
), asked AS (
    SELECT DISTINCT job_id, job_type, entry ->> '$' AS table_name
    FROM named
    WHERE json_type(entry) = 'VARCHAR' AND (entry ->> '$') <> ''
    QUALIFY step_no = max(step_no) OVER (PARTITION BY job_id, job_type)
)
SELECT asked.*, item FROM asked LEFT JOIN side_configs USING (job_id, job_type, table_name)

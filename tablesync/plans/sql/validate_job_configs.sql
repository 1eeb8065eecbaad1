WITH problems AS (
    SELECT job_id, job_type, unnest([
        if(coalesce(job_runner.type, '') NOT IN ('ECS_Fargate', 'Databricks'), 'unknown_runner', NULL),
        if(job_runner.type = 'ECS_Fargate' AND coalesce(job_runner.config.param_store_table, '') = '',
            'no_param_store', NULL),
        if(job_param IS NOT NULL AND json_type(try_cast(job_param AS JSON)) IS DISTINCT FROM 'OBJECT',
            'bad_job_param', NULL),
        if(pre_steps IS NOT NULL AND coalesce(json_type(try_cast(pre_steps AS JSON)), '') NOT IN ('ARRAY', 'NULL'),
            'bad_pre_steps', NULL)]) AS problem
    FROM job_configs
    UNION
    SELECT p.job_id, p.job_type, 'unknown_next_job'
    FROM (SELECT job_id, job_type, unnest(next_jobs) AS entry FROM job_configs) p
    ANTI JOIN job_configs c ON c.job_id = p.entry.id AND c.job_type = p.entry.type
)
SELECT *, (SELECT count(DISTINCT run_id) FROM job_runs r
    WHERE r.job_id = p.job_id AND r.job_type = p.job_type) AS runs
FROM problems p WHERE problem IS NOT NULL

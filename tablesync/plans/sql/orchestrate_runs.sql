-- uses: requests, verdicts, links
WITH decided AS (
    SELECT execution_id, job_id, job_type,
        CASE WHEN NOT resolved THEN 'CONFIG_ERROR'
             WHEN coalesce(job_runner.type, '') NOT IN ('ECS_Fargate', 'Databricks') THEN 'ROUTE_ERROR'
             WHEN job_runner.type = 'ECS_Fargate' AND coalesce(job_runner.config.param_store_table, '') = ''
                 THEN 'TRIGGER_FAILED'
             WHEN launch IS NULL THEN 'NOT_LAUNCHED'
             WHEN coalesce(launch.store_error, launch.client_error) IS NOT NULL
                 OR coalesce(len(launch.tasks), 0) = 0 THEN 'TRIGGER_FAILED'
             ELSE coalesce(v.outcome, 'RUNNING') END AS outcome
    FROM requests LEFT JOIN verdicts v USING (execution_id)
)
SELECT *, (SELECT count(*)::INTEGER FROM links l
    WHERE l.job_id = d.job_id AND l.job_type = d.job_type AND d.outcome = 'SUCCESS') AS children
FROM decided d

-- uses: runs
SELECT run_id, job_id, job_type, job_runner.type AS runner_type,
    CASE runner_type WHEN 'ECS_Fargate' THEN 'TriggerEcsJob' WHEN 'Databricks' THEN 'TriggerDbrJob'
         ELSE 'HandleError' END AS route
FROM runs LEFT JOIN job_configs USING (job_id, job_type)

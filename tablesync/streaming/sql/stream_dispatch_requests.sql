-- uses: requests
SELECT execution_id, version_time,
    CASE WHEN resolved AND job_runner.type = 'ECS_Fargate' THEN 'TriggerEcsJob'
         WHEN resolved AND job_runner.type = 'Databricks' THEN 'TriggerDbrJob'
         ELSE 'HandleError' END AS route,
    CASE WHEN version_time IS NULL THEN 'no_version' WHEN NOT resolved THEN 'no_config'
         WHEN route = 'HandleError' THEN 'unknown_runner' END AS reason
FROM requests

-- uses: requests
WITH launches AS (
    SELECT *, CASE WHEN coalesce(job_runner.config.param_store_table, '') = '' THEN 'param_store_config_error'
                   WHEN launch.store_error IS NOT NULL THEN 'param_store_write_failed'
                   WHEN launch.client_error IS NOT NULL THEN 'client_error'
                   WHEN coalesce(len(launch.tasks), 0) = 0 THEN 'no_tasks' END AS error_kind
    FROM requests WHERE launch IS NOT NULL AND job_runner.type = 'ECS_Fargate'
)
SELECT execution_id, run_id,
    if(error_kind IS NULL, 'TRIGGERED', 'TRIGGER_FAILED') AS trigger_status,
    if(error_kind IS NULL, launch.tasks[1].task_arn, '') AS task_arn,
    error_kind,
    CASE error_kind WHEN 'param_store_write_failed' THEN launch.store_error
         WHEN 'client_error' THEN launch.client_error
         WHEN 'no_tasks' THEN coalesce(array_to_string([f.reason FOR f IN launch.failures], ','), '')
    END AS error_detail,
    coalesce(job_runner.name, '') AS runner_name, 'ECS' AS runner_type
FROM launches

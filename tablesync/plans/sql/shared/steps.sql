-- The items of each config's list of steps.
WITH lists AS (
    SELECT job_id, job_type, json_extract(try_cast(pre_steps AS JSON), '$[*]') AS items
    FROM job_configs
), items AS (
    SELECT job_id, job_type, generate_subscripts(items, 1) - 1 AS step_no, unnest(items) AS step
    FROM lists
)
SELECT *,
    if(json_type(step, '$.pre_step_type') = 'VARCHAR', nullif(step ->> '$.pre_step_type', ''), NULL)
        AS step_type
FROM items

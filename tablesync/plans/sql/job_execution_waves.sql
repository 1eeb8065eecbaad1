-- uses: links, closure
WITH RECURSIVE looping AS (
    SELECT job_id, job_type FROM closure WHERE job_id = child_id AND job_type = child_type
), placed AS (
    SELECT job_id, job_type,
        CASE WHEN (job_id, job_type) IN (SELECT (job_id, job_type) FROM looping) THEN 'on_cycle'
             WHEN (job_id, job_type) IN (
                 SELECT (child_id, child_type) FROM closure JOIN looping USING (job_id, job_type))
                 THEN 'after_cycle'
             ELSE 'ordered' END AS placement
    FROM job_configs
), paths AS (
    SELECT job_id, job_type, 0 AS wave FROM placed WHERE placement = 'ordered'
    UNION
    SELECT child_id, child_type, wave + 1
    FROM paths JOIN links USING (job_id, job_type)
    JOIN placed c ON c.job_id = child_id AND c.job_type = child_type AND c.placement = 'ordered'
)
SELECT job_id, job_type, placement, max(wave) AS wave
FROM placed LEFT JOIN paths USING (job_id, job_type)
GROUP BY ALL

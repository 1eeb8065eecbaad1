-- uses: marks
WITH addresses AS (
    SELECT job_id, job_type, try_cast(job_param AS JSON) AS param,
        if(json_type(param, '$.source.url') = 'VARCHAR', param ->> '$.source.url', NULL) AS url
    FROM job_configs
)
SELECT job_id, job_type, mark,
    if(mark IS NULL, url, url || if(contains(url, '?'), '&', '?') || 'changedSince=' || mark) AS source_url
FROM addresses LEFT JOIN marks USING (job_id, job_type)

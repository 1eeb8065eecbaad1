-- uses: runs, steps, pulls, marks
WITH wanting AS (
    SELECT DISTINCT job_id, job_type, true AS wants FROM steps WHERE step_type = 'change_since_append'
), pulled AS (
    SELECT job_id, job_type, string_agg(table_name, ',' ORDER BY table_name) AS tables_asked,
        coalesce(string_agg(table_name, ',' ORDER BY table_name) FILTER (item IS NOT NULL), '') AS tables_found
    FROM pulls GROUP BY ALL
)
SELECT run_id, job_param, wants IS NOT NULL AS wants_mark, if(wants, mark, NULL) AS mark,
    tables_asked, tables_found
FROM runs
JOIN job_configs USING (job_id, job_type)
LEFT JOIN wanting USING (job_id, job_type)
LEFT JOIN marks USING (job_id, job_type)
LEFT JOIN pulled USING (job_id, job_type)

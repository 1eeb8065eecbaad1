-- uses: runs, pulls
SELECT run_id, table_name,
    CASE WHEN item IS NOT NULL THEN 'found'
         WHEN table_name IN (SELECT table_name FROM side_configs) THEN 'no_row'
         ELSE 'no_table' END AS outcome,
    item
FROM runs JOIN pulls USING (job_id, job_type)

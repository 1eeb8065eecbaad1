-- uses: runs
WITH RECURSIVE parents AS (
    SELECT run_id, nullif(custom_attributes['parent_run_id'], '') AS parent_run_id FROM runs
), descent AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth,
        if(parent_run_id IS NULL, 'complete', 'parent_gone') AS ending
    FROM parents p WHERE NOT EXISTS (FROM parents o WHERE o.run_id = p.parent_run_id)
    UNION ALL
    SELECT p.run_id, root_run_id, depth + 1, ending FROM descent d JOIN parents p ON p.parent_run_id = d.run_id
)
SELECT run_id, parent_run_id, root_run_id, depth, coalesce(ending, 'cycle') AS lineage
FROM parents LEFT JOIN descent USING (run_id)

-- Every job that a job reaches, with the fewest links.
-- uses: links
WITH RECURSIVE walks AS (
    SELECT *, 1 AS hops, [(child_id, child_type)] AS visited FROM links
    UNION ALL
    SELECT w.job_id, w.job_type, l.child_id, l.child_type, w.hops + 1,
        list_append(w.visited, (l.child_id, l.child_type))
    FROM walks w
    JOIN links l ON l.job_id = w.child_id AND l.job_type = w.child_type
    WHERE NOT list_contains(w.visited, (l.child_id, l.child_type))
)
SELECT job_id, job_type, child_id, child_type, min(hops) AS hops FROM walks GROUP BY ALL

-- uses: log_lines
SELECT log_group, if(runtime.kind <> '', runtime.id, levelled.id) AS request_id,
    min(ts) AS first_at, max(ts) AS last_at,
    count(*) FILTER (runtime.kind = 'START') AS starts,
    count(*) FILTER (runtime.kind = 'END') AS ends,
    count(*) FILTER (levelled.level IN ('ERROR', 'CRITICAL')) AS error_lines,
    sum(duration_ms) AS duration_ms,
    starts > 0 AND starts = ends AS complete
FROM log_lines WHERE runtime.kind <> '' OR stated_at IS NOT NULL
GROUP BY 1, 2

-- uses: versions
WITH stays AS (
    SELECT * FROM versions WHERE updated IS NOT NULL
    WINDOW in_order AS (PARTITION BY run_id ORDER BY updated)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
), moves AS (
    SELECT job_type, lag(status) OVER in_order AS from_status, status AS to_status,
        (epoch(updated) - epoch(lag(updated) OVER in_order))::BIGINT AS lasted
    FROM stays WINDOW in_order AS (PARTITION BY run_id ORDER BY updated)
)
SELECT job_type, from_status, to_status, count(*) AS transitions,
    sum(lasted)::BIGINT AS total_seconds, max(lasted) AS max_seconds
FROM moves WHERE lasted IS NOT NULL
GROUP BY ALL

-- uses: runs
WITH finished AS (
    SELECT *, status IN ('FAILED', 'TRIGGER_FAILED') AS failed,
        row_number() OVER in_order AS turn, lead(last_updated_time) OVER in_order AS next_time
    FROM runs
    WHERE job_id IS NOT NULL AND job_type IS NOT NULL
        AND status IN ('COMPLETED', 'SUCCESS', 'FAILED', 'TRIGGER_FAILED')
    WINDOW in_order AS (PARTITION BY job_id, job_type ORDER BY last_updated_time, run_id)
), islands AS (
    SELECT *, turn - row_number() OVER (PARTITION BY job_id, job_type ORDER BY turn) AS island
    FROM finished WHERE failed
)
SELECT first(run_id ORDER BY turn) AS first_run_id, job_id, job_type, count(*) AS failures,
    min(last_updated_time) AS first_failed_time, max(last_updated_time) AS last_failed_time,
    last(next_time ORDER BY turn) AS recovered_time
FROM islands
GROUP BY job_id, job_type, island
HAVING count(*) >= 2

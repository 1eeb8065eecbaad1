-- What its polls decide for each polled execution.
-- uses: polls
WITH deciding AS (
    SELECT * FROM polls WHERE poll_no = 120 OR meaning <> 'RUNNING'
    QUALIFY poll_no = min(poll_no) OVER (PARTITION BY execution_id)
)
SELECT execution_id,
    CASE WHEN poll_no = 120 THEN 'POLL_LIMIT' ELSE coalesce(meaning, 'RUNNING') END AS outcome,
    coalesce(poll_no + 1, all_polls)::INTEGER AS polls,
    ts AS decided_at
FROM (SELECT execution_id, count(*) AS all_polls FROM polls GROUP BY ALL)
LEFT JOIN deciding USING (execution_id)

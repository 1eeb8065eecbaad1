-- uses: verdicts
WITH launches AS (
    SELECT *, coalesce(launch.store_error, launch.client_error) IS NULL
        AND coalesce(len(launch.tasks), 0) > 0 AS has_started
    FROM executions WHERE launch IS NOT NULL
)
SELECT l.execution_id, run_id,
    if(has_started, coalesce(v.outcome, 'RUNNING'), 'TRIGGER_FAILED') AS outcome,
    coalesce(v.polls, 0) AS polls, decided_at,
    coalesce(v.outcome = 'SUCCESS', false) AS follow_up
FROM launches l LEFT JOIN verdicts v ON v.execution_id = if(has_started, l.execution_id, NULL)

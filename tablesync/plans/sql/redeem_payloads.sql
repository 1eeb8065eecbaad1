-- uses: payload_store
WITH fetched AS (
    SELECT execution_id, run_id, payload, try_cast(payload AS JSON) AS body,
        CASE WHEN put_id IS NULL THEN 'missing' WHEN ttl <> 0 AND ttl < 1706659200 THEN 'expired'
             WHEN json_type(body) = 'OBJECT' THEN 'ok' ELSE 'unreadable' END AS outcome
    FROM executions LEFT JOIN payload_store USING (run_id)
    WHERE len(launch.tasks) > 0
)
SELECT execution_id, run_id, outcome, if(outcome = 'ok', payload, NULL) AS payload,
    if(outcome = 'ok' AND json_type(body, '$.source.name') = 'VARCHAR', body ->> '$.source.name', NULL)
        AS source_name
FROM fetched

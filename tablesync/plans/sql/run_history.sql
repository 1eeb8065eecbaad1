-- uses: versions
SELECT run_id, last_updated_time,
    (row_number() OVER (PARTITION BY run_id ORDER BY last_updated_time))::INTEGER AS version_no,
    status, error,
    EXISTS (FROM executions e WHERE e.run_id = v.run_id AND e.last_updated_time = v.last_updated_time)
        AS requested
FROM versions v
WHERE run_id IN (SELECT run_id FROM executions WHERE last_updated_time <> '')

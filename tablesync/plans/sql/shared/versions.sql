-- The distinct ledger rows, with their valid times as instants.
WITH pattern AS (SELECT '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ' AS valid)
SELECT r.*,
    if(last_updated_time SIMILAR TO valid, try_cast(last_updated_time AS TIMESTAMPTZ), NULL) AS updated,
    if(start_time SIMILAR TO valid, try_cast(start_time AS TIMESTAMPTZ), NULL) AS started,
    if(end_time SIMILAR TO valid, try_cast(end_time AS TIMESTAMPTZ), NULL) AS ended,
    if(last_heartbeat_time SIMILAR TO valid, try_cast(last_heartbeat_time AS TIMESTAMPTZ), NULL) AS heard
FROM (SELECT DISTINCT * FROM job_runs) r, pattern

-- The distinct polls, numbered per execution, with what each means.
SELECT *,
    row_number() OVER (PARTITION BY execution_id ORDER BY ts, event_id) - 1 AS poll_no,
    CASE WHEN state IN ('PENDING', 'RUNNING') THEN 'RUNNING'
         WHEN state = 'TERMINATED' AND result_state = 'SUCCESS' THEN 'SUCCESS'
         ELSE 'FAILED' END AS meaning
FROM (SELECT DISTINCT * FROM status_events WHERE kind = 'poll')

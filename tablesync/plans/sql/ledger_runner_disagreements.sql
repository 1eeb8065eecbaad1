-- uses: runs, polls
WITH launches AS (
    SELECT * FROM executions WHERE launch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, execution_id DESC) = 1
), reports AS (
    SELECT * FROM polls WHERE state IN ('TERMINATED', 'INTERNAL_ERROR')
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY poll_no) = 1
)
SELECT run_id, execution_id, status AS ledger_status, meaning AS runner_status, ts AS reported_at
FROM runs JOIN launches USING (run_id) JOIN reports USING (execution_id)
WHERE meaning IS DISTINCT FROM if(status = 'COMPLETED', 'SUCCESS', status)

-- uses: polls
SELECT event_id, execution_id, poll_no::INTEGER AS poll_count, meaning AS job_status,
    max(if(meaning = 'RUNNING', ts, NULL)) OVER in_order AS last_heartbeat,
    coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER in_order) > 300000000, false) AS stalled,
    coalesce(epoch_us(ts) - epoch_us(started_at) > 86400000000, false) AS overdue
FROM polls LEFT JOIN executions USING (execution_id)
WINDOW in_order AS (PARTITION BY execution_id ORDER BY poll_no)

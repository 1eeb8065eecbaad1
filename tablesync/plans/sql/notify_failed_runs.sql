-- uses: versions
WITH RECURSIVE failures AS (
    SELECT *, dense_rank() OVER (ORDER BY job_id, job_type) AS job,
        row_number() OVER (PARTITION BY job_id, job_type ORDER BY updated, run_id) AS turn
    FROM versions WHERE status IN ('FAILED', 'TRIGGER_FAILED') AND updated IS NOT NULL
), walk AS (
    SELECT job, turn, turn AS notice, epoch(updated) AS noticed_at FROM failures WHERE turn = 1
    UNION ALL
    SELECT f.job, f.turn, if(epoch(updated) >= noticed_at + 3600, f.turn, notice),
        if(epoch(updated) >= noticed_at + 3600, epoch(updated), noticed_at)
    FROM walk w JOIN failures f ON f.job = w.job AND f.turn = w.turn + 1
)
SELECT run_id, last_updated_time, job_id, job_type, error, count(*) - 1 AS suppressed
FROM failures f JOIN walk w ON w.job = f.job AND w.notice = f.turn
GROUP BY ALL

-- When each job's last successful run started.
-- uses: versions
SELECT job_id, job_type, max(start_time) AS mark
FROM versions
WHERE status = 'COMPLETED' AND started IS NOT NULL
GROUP BY ALL

-- uses: versions, runs
WITH points AS (
    SELECT * FROM versions WHERE status IN ('WAITING', 'RUNNING')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY last_updated_time DESC) = 1
)
SELECT r.run_id, r.last_updated_time AS failed_time,
    (SELECT count(*) FROM versions v WHERE v.run_id = r.run_id AND v.status IN ('FAILED', 'TRIGGER_FAILED'))
        AS failures,
    p.last_updated_time AS restart_time, p.status AS restart_status, p.job_id, p.job_type,
    CASE WHEN p.run_id IS NULL THEN 'no_restart_point' WHEN c.job_id IS NULL THEN 'no_config'
         ELSE 'ready' END AS outcome
FROM runs r
LEFT JOIN points p ON p.run_id = r.run_id
LEFT JOIN job_configs c ON c.job_id = p.job_id AND c.job_type = p.job_type
WHERE r.status IN ('FAILED', 'TRIGGER_FAILED')

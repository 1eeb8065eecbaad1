-- uses: runs, payload_store
WITH written AS (
    SELECT run_id, coalesce(job_param, '{}') AS payload, 1707264000::BIGINT AS ttl, true AS offloaded
    FROM runs JOIN job_configs USING (job_id, job_type) WHERE status = 'WAITING'
)
SELECT * FROM written
UNION ALL
SELECT run_id, payload, ttl, false FROM payload_store ANTI JOIN written USING (run_id)

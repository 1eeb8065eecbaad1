-- uses: runs
WITH timed AS (
    SELECT *, if(status IN ('COMPLETED', 'SUCCESS') AND ended >= started,
        (epoch(ended) - epoch(started))::BIGINT, NULL) AS lasted
    FROM runs
)
SELECT job_id, job_type, make_timestamp(epoch_us(updated))::DATE AS day, count(*) AS runs,
    count(*) FILTER (status IN ('COMPLETED', 'SUCCESS')) AS succeeded,
    count(*) FILTER (status IN ('FAILED', 'TRIGGER_FAILED')) AS failed,
    count(*) - succeeded - failed AS others,
    avg(lasted) AS mean_seconds, max(lasted) AS max_seconds
FROM timed
GROUP BY 1, 2, 3

WITH reports AS (
    SELECT DISTINCT event_id, log_group, make_timestamp(epoch_us(ts))::DATE AS day,
        nullif(regexp_extract(message, 'Billed Duration: (\d+(\.\d+)?) ms', 1), '')::DOUBLE AS billed,
        nullif(regexp_extract(message, 'Init Duration: (\d+(\.\d+)?) ms', 1), '')::DOUBLE AS init,
        nullif(regexp_extract(message, 'Memory Size: (\d+(\.\d+)?) MB', 1), '')::DOUBLE AS size,
        nullif(regexp_extract(message, 'Max Memory Used: (\d+(\.\d+)?) MB', 1), '')::DOUBLE AS used
    FROM log_events
    WHERE starts_with(message, 'REPORT RequestId: ')
)
SELECT log_group, day, count(*) AS invocations, count(*) - count(billed) AS unbilled,
    count(init) AS cold_starts, coalesce(sum(billed), 0) AS billed_ms, coalesce(sum(init), 0) AS init_ms,
    coalesce(sum(billed * size), 0) / 1024000 AS gb_seconds,
    max(used) AS peak_memory_mb, max(size) AS memory_size_mb
FROM reports
GROUP BY log_group, day

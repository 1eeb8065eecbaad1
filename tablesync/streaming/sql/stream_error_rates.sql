SELECT log_group, to_timestamp(floor(epoch(ts) / 300) * 300) AS interval_start, count(*) AS log_lines,
    count(*) FILTER (contains(message, 'ERROR')) AS error_lines, error_lines / log_lines AS error_share
FROM (SELECT DISTINCT * FROM log_events WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000)
GROUP BY 1, 2

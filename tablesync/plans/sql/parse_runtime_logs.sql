-- uses: log_lines
SELECT event_id, ts,
    coalesce(nullif(runtime.kind, ''), if(is_log, 'LOG', 'OTHER')) AS line_type,
    if(is_log, levelled.level, NULL) AS level,
    if(is_log, stated_at, NULL) AS logged_at,
    if(is_log, levelled.id, nullif(runtime.id, '')) AS request_id,
    if(is_log, levelled.text, NULL) AS text,
    duration_ms,
    if(line_type = 'REPORT',
        try_cast(regexp_extract(line, 'Billed Duration: (\d+(\.\d+)?) ms', 1) AS DOUBLE), NULL) AS billed_ms
FROM (SELECT *, stated_at IS NOT NULL AND levelled.text <> '' AS is_log FROM log_lines)

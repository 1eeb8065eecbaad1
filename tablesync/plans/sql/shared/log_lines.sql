-- The distinct log records with the parts of their runtime and levelled forms.
WITH matched AS (
    SELECT *, rtrim(message, E' \t\r\n') AS line,
        regexp_extract(line, '^(START|END|REPORT) RequestId: ([^ \t\r\n]+)(?:[ \t]+Duration: (\d+(?:\.\d+)?) ms)?',
            ['kind', 'id', 'millis']) AS runtime,
        regexp_extract(line, '(?s)^\[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\][ \t]+'
            || '(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z)[ \t]+([^ \t\r\n]+)(?:[ \t]+(.+))?',
            ['level', 'time', 'id', 'text']) AS levelled
    FROM (SELECT DISTINCT * FROM log_events)
)
SELECT *, try_cast(levelled.time AS TIMESTAMPTZ) AS stated_at,
    if(runtime.kind = 'REPORT', try_cast(runtime.millis AS DOUBLE), NULL) AS duration_ms
FROM matched

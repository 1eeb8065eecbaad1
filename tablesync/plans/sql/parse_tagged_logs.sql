-- uses: log_lines
WITH tagged AS (
    SELECT event_id,
        regexp_extract(line, '(?s)^\[(?:DEBUG|INFO|WARNING|ERROR|CRITICAL)\](?:[ \t]+[^ \t\r\n]+){2}[ \t]+'
            || '\[(\w+)\](?: \[(\w+)\])?(?: (.*))?$', ['component', 'step', 'details']) AS parts,
        string_split(regexp_replace(', ' || parts['details'], ', (\w+=)', chr(0) || '\1', 'g'), chr(0))[2:] AS pieces
    FROM log_lines WHERE parts['component'] <> ''
), fields AS (
    SELECT event_id, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS piece FROM tagged
)
SELECT event_id, coalesce(split_part(piece, '=', 1), '') AS field_name,
    parts.component AS component, nullif(parts.step, '') AS step,
    arg_max(piece[strpos(piece, '=') + 1:], position) AS field_value
FROM tagged LEFT JOIN fields USING (event_id)
GROUP BY ALL

-- uses: sides
WITH names(position, column_name, is_text) AS (
    VALUES (1, 'item_id', false), (2, 'alt_id_type', true), (3, 'venue_key', false), (4, 'alt_id', true),
        (5, 'venue_id', false), (6, 'view_flag', true), (7, 'changed_at', false),
        (8, 'deleted_flag', true), (9, 'owner_id', false)
), cells AS (
    SELECT side, generate_subscripts(texts, 1) AS position, unnest(texts) AS value FROM sides
)
SELECT column_name,
    count(*) FILTER (side = 'a') AS rows_a, count(*) FILTER (side = 'b') AS rows_b,
    rows_a - count(value) FILTER (side = 'a') AS nulls_a,
    rows_b - count(value) FILTER (side = 'b') AS nulls_b,
    count(DISTINCT value) FILTER (side = 'a') AS distinct_a,
    count(DISTINCT value) FILTER (side = 'b') AS distinct_b,
    max(strlen(value)::INTEGER) FILTER (is_text AND side = 'a') AS longest_a,
    max(strlen(value)::INTEGER) FILTER (is_text AND side = 'b') AS longest_b,
    [rows_a, nulls_a, distinct_a, longest_a] IS NOT DISTINCT FROM [rows_b, nulls_b, distinct_b, longest_b]
        AS same
FROM names LEFT JOIN cells USING (position)
GROUP BY column_name

-- uses: cells
SELECT name AS column_name,
    count(column_name) FILTER (absence IS NULL AND value_a IS NOT DISTINCT FROM value_b) AS matched,
    count(*) FILTER (absence IS NULL AND value_a IS DISTINCT FROM value_b) AS mismatched,
    count(value_b) FILTER (absence IS NULL AND value_a IS NULL) AS null_only_in_a,
    count(value_a) FILTER (absence IS NULL AND value_b IS NULL) AS null_only_in_b,
    count(*) FILTER (absence = 'MISSING IN B') AS missing,
    count(*) FILTER (absence = 'ROGUE IN B') AS rogue
FROM unnest(['alt_id', 'venue_id', 'view_flag', 'changed_at', 'deleted_flag', 'owner_id']) names(name)
LEFT JOIN cells ON column_name = name
GROUP BY name

-- Each key of either identifier table with its row counts and status.
-- uses: sides
SELECT item_id, alt_id_type, venue_key, row_key,
    count(*) FILTER (side = 'a') AS rows_a,
    count(*) FILTER (side = 'b') AS rows_b,
    CASE WHEN rows_a = 0 THEN 'rogue' WHEN rows_b = 0 THEN 'missing'
         WHEN list_sort(list(whole_row) FILTER (side = 'a')) = list_sort(list(whole_row) FILTER (side = 'b'))
         THEN 'matched' ELSE 'mismatched' END AS state
FROM sides
GROUP BY item_id, alt_id_type, venue_key, row_key

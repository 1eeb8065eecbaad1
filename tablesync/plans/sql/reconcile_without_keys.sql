-- uses: sides
SELECT item_id, alt_id_type, venue_key, alt_id, venue_id, view_flag, changed_at, deleted_flag, owner_id,
    count(*) FILTER (side = 'a') AS count_a, count(*) FILTER (side = 'b') AS count_b,
    if(count_a > count_b, 'MISSING IN B', 'ROGUE IN B') AS status
FROM sides
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
HAVING count_a <> count_b

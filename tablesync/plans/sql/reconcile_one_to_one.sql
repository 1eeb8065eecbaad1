-- uses: sides
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY side, whole_row) AS copy_no FROM sides
), twinned AS (
    SELECT *, count(*) OVER (PARTITION BY whole_row, copy_no) = 2 AS has_twin FROM copies
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY row_key, side, has_twin ORDER BY safe_hash) AS turn
    FROM twinned
)
SELECT item_id, alt_id_type, venue_key,
    max(safe_hash) FILTER (side = 'a') AS hash_a,
    max(safe_hash) FILTER (side = 'b') AS hash_b,
    CASE WHEN hash_a IS NULL THEN 'ROGUE IN B' WHEN hash_b IS NULL THEN 'MISSING IN B'
         WHEN hash_a = hash_b THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM numbered
GROUP BY item_id, alt_id_type, venue_key, has_twin, turn

-- uses: sides, key_states
WITH common AS (
    SELECT row_key, whole_row FROM sides WHERE side = 'a'
    INTERSECT ALL
    SELECT row_key, whole_row FROM sides WHERE side = 'b'
)
SELECT item_id, alt_id_type, venue_key, rows_a, rows_b, count(whole_row) AS matched,
    least(rows_a, rows_b) - matched AS mismatched,
    greatest(rows_a - rows_b, 0) AS missing, greatest(rows_b - rows_a, 0) AS rogue
FROM key_states LEFT JOIN common USING (row_key)
WHERE rows_a > 1 OR rows_b > 1
GROUP BY 1, 2, 3, 4, 5

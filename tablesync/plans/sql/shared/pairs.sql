-- The full outer join of both identifier tables on their key.
-- uses: sides
SELECT coalesce(a.item_id, b.item_id) AS item_id,
    coalesce(a.alt_id_type, b.alt_id_type) AS alt_id_type,
    coalesce(a.venue_key, b.venue_key) AS venue_key,
    CASE WHEN a.side IS NULL THEN 'ROGUE IN B' WHEN b.side IS NULL THEN 'MISSING IN B' END AS absence,
    a, b
FROM (FROM sides WHERE side = 'a') a
FULL JOIN (FROM sides WHERE side = 'b') b ON a.row_key = b.row_key

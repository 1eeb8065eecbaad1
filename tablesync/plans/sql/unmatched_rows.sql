-- uses: sides
SELECT item_id, alt_id_type, venue_key, alt_id, venue_id, view_flag, changed_at, deleted_flag, owner_id,
    if(side = 'a', 'MISSING IN B', 'ROGUE IN B') AS status
FROM sides s
WHERE NOT EXISTS (FROM sides o WHERE o.row_key = s.row_key AND o.side <> s.side)

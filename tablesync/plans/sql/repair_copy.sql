-- uses: key_states
SELECT item_id, alt_id_type, venue_key,
    CASE state WHEN 'missing' THEN 'insert' WHEN 'rogue' THEN 'delete' ELSE 'replace' END AS action,
    rows_b AS rows_removed, rows_a AS rows_written
FROM key_states WHERE state <> 'matched'

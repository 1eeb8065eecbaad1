-- uses: pairs
SELECT item_id, alt_id_type, venue_key, a.row_hash AS hash_a, b.row_hash AS hash_b,
    coalesce(absence, if(hash_a = hash_b, 'MATCH', 'MISMATCH')) AS status
FROM pairs

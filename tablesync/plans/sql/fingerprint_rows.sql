-- uses: sides
SELECT item_id, alt_id_type, venue_key, row_hash, safe_hash FROM sides WHERE side = 'a'

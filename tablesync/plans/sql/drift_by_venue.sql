-- uses: key_states
SELECT venue_key, alt_id_type,
    count(*) FILTER (state = 'matched') AS matched_keys,
    count(*) FILTER (state = 'mismatched') AS mismatched_keys,
    count(*) FILTER (state = 'missing') AS missing_keys,
    count(*) FILTER (state = 'rogue') AS rogue_keys,
    (mismatched_keys + missing_keys + rogue_keys) / count(*) AS drift_share
FROM key_states
GROUP BY venue_key, alt_id_type

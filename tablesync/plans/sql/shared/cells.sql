-- Each value column of each joined row, with both values as text.
-- uses: pairs
SELECT item_id, alt_id_type, venue_key, absence,
    unnest(['alt_id', 'venue_id', 'view_flag', 'changed_at', 'deleted_flag', 'owner_id']) AS column_name,
    unnest(a.texts[4:9]) AS value_a,
    unnest(b.texts[4:9]) AS value_b
FROM pairs

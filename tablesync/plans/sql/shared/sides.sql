-- The rows of both identifier tables, with their key, whole row and hashes.
WITH stacked AS (
    SELECT 'a' AS side, * FROM alt_ids UNION ALL SELECT 'b', * FROM alt_ids_copy
), written AS (
    SELECT *, [item_id::VARCHAR, alt_id_type, venue_key::VARCHAR, alt_id, venue_id::VARCHAR,
        view_flag, strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f'), deleted_flag, owner_id::VARCHAR]
        AS texts
    FROM stacked
)
SELECT *,
    to_json(texts[1:3])::VARCHAR AS row_key,
    to_json(texts)::VARCHAR AS whole_row,
    md5(array_to_string([coalesce(t, '__NULL__') FOR t IN texts], '|')) AS row_hash,
    md5(array_to_string([coalesce(strlen(t) || ':' || t, '-') FOR t IN texts], '|')) AS safe_hash
FROM written

-- uses: pairs
SELECT item_id, coalesce(absence, 'MATCH') AS item_id_status,
    alt_id_type, coalesce(absence, 'MATCH') AS alt_id_type_status,
    venue_key, coalesce(absence, 'MATCH') AS venue_key_status,
    a.alt_id AS alt_id_a, b.alt_id AS alt_id_b,
    coalesce(absence, if(alt_id_a IS DISTINCT FROM alt_id_b, 'MISMATCH', 'MATCH')) AS alt_id_status,
    a.venue_id AS venue_id_a, b.venue_id AS venue_id_b,
    coalesce(absence, if(venue_id_a IS DISTINCT FROM venue_id_b, 'MISMATCH', 'MATCH')) AS venue_id_status,
    a.view_flag AS view_flag_a, b.view_flag AS view_flag_b,
    coalesce(absence, if(view_flag_a IS DISTINCT FROM view_flag_b, 'MISMATCH', 'MATCH')) AS view_flag_status,
    a.changed_at AS changed_at_a, b.changed_at AS changed_at_b,
    coalesce(absence, if(changed_at_a IS DISTINCT FROM changed_at_b, 'MISMATCH', 'MATCH')) AS changed_at_status,
    a.deleted_flag AS deleted_flag_a, b.deleted_flag AS deleted_flag_b,
    coalesce(absence, if(deleted_flag_a IS DISTINCT FROM deleted_flag_b, 'MISMATCH', 'MATCH'))
        AS deleted_flag_status,
    a.owner_id AS owner_id_a, b.owner_id AS owner_id_b,
    coalesce(absence, if(owner_id_a IS DISTINCT FROM owner_id_b, 'MISMATCH', 'MATCH')) AS owner_id_status
FROM pairs

-- uses: marks
WITH since AS (
    SELECT max(mark)::TIMESTAMP AS mark FROM marks WHERE job_id = 'alt_id_sync' AND job_type = 'sourcing'
), loaded AS (
    SELECT a.* FROM alt_ids a, since
    WHERE mark IS NULL OR changed_at >= mark
    QUALIFY row_number() OVER (
        PARTITION BY item_id, alt_id_type, venue_key
        ORDER BY changed_at DESC NULLS LAST, alt_id DESC NULLS LAST, venue_id DESC NULLS LAST,
            view_flag DESC NULLS LAST, deleted_flag DESC NULLS LAST, owner_id DESC NULLS LAST) = 1
)
SELECT *, 'loaded' AS origin FROM loaded
UNION ALL
SELECT *, 'kept' FROM alt_ids_copy b
ANTI JOIN loaded l ON l.item_id IS NOT DISTINCT FROM b.item_id
    AND l.alt_id_type IS NOT DISTINCT FROM b.alt_id_type AND l.venue_key IS NOT DISTINCT FROM b.venue_key

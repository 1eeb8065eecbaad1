-- uses: pairs
SELECT status, priority, count(verdict) AS row_count
FROM (VALUES ('MATCH', NULL), ('MISMATCH', 'investigate'), ('MISSING IN B', 'Priority 1'),
    ('ROGUE IN B', 'Priority 2')) statuses(status, priority)
LEFT JOIN (SELECT coalesce(absence, if(a.row_hash = b.row_hash, 'MATCH', 'MISMATCH')) AS verdict FROM pairs)
    ON verdict = status
GROUP BY ALL

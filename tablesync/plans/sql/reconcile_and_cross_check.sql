-- uses: pairs
WITH verdicts AS (
    SELECT coalesce(absence, if(a.row_hash = b.row_hash, 'MATCH', 'MISMATCH')) AS by_hash,
        coalesce(absence, if(a.whole_row = b.whole_row, 'MATCH', 'MISMATCH')) AS by_column
    FROM pairs
), counted AS (
    SELECT status, priority,
        (SELECT count(*) FROM verdicts WHERE by_hash = status) AS hash_count,
        (SELECT count(*) FROM verdicts WHERE by_column = status) AS column_count
    FROM (VALUES ('MATCH', NULL), ('MISMATCH', 'investigate'), ('MISSING IN B', 'Priority 1'),
        ('ROGUE IN B', 'Priority 2')) statuses(status, priority)
)
SELECT *, hash_count = column_count AS agree FROM counted

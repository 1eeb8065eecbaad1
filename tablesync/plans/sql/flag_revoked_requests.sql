-- uses: claims
SELECT r.request_id, r.jti, count(l.ts) > 0 AS revoked, min(l.ts) AS revoked_at
FROM claims r
LEFT JOIN (FROM claims WHERE is_logout) l ON l.jti = r.jti AND l.ts <= r.ts AND epoch(r.ts) < l.expires
WHERE NOT r.is_logout AND r.jti IS NOT NULL
GROUP BY r.request_id, r.jti

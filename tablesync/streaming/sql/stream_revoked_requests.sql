-- uses: claims
WITH on_time AS (SELECT * FROM claims WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000)
SELECT r.request_id, r.jti, r.ts, min(l.ts) AS revoked_at
FROM on_time r JOIN on_time l ON l.jti = r.jti AND l.ts <= r.ts AND epoch(r.ts) < l.expires
WHERE l.is_logout AND NOT r.is_logout
GROUP BY ALL

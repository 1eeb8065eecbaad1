-- uses: payload_store
SELECT run_id, put_id, payload, ttl FROM payload_store
WHERE coalesce(ttl, 0) = 0 OR ttl >= 1706659200

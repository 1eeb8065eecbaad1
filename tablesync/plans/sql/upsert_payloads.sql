-- uses: payload_store
SELECT run_id, put_id, payload, ttl FROM payload_store

-- The last write of each key.
SELECT * FROM payload_puts QUALIFY put_id = max(put_id) OVER (PARTITION BY run_id)

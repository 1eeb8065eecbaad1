SELECT put_id, run_id, coalesce(strlen(payload), 0) AS payload_bytes,
    CASE WHEN payload_bytes <= 8192 THEN 'inline' WHEN payload_bytes < 368640 THEN 'stored'
         WHEN payload_bytes <= 409600 THEN 'near_limit' ELSE 'over_limit' END AS size_class
FROM payload_puts

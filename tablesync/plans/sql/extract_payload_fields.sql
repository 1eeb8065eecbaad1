WITH objects AS (
    SELECT put_id, try_cast(payload AS JSON) AS body,
        coalesce(json_type(body, '$.source'), 'OBJECT') = 'OBJECT' AS usable_source
    FROM payload_puts WHERE json_type(body) = 'OBJECT'
), fields AS (
    SELECT put_id,
        CASE WHEN NOT usable_source THEN NULL WHEN NOT json_exists(body, '$.source.name') THEN ''
             WHEN json_type(body, '$.source.name') = 'VARCHAR' THEN body ->> '$.source.name' END AS source_name,
        CASE WHEN NOT usable_source THEN NULL WHEN NOT json_exists(body, '$.source.url') THEN ''
             WHEN json_type(body, '$.source.url') = 'VARCHAR' THEN body ->> '$.source.url' END AS source_url,
        CASE WHEN NOT json_exists(body, '$.batch_size') THEN 1000
             WHEN json_type(body, '$.batch_size') LIKE '%BIGINT'
                 THEN try_cast(body ->> '$.batch_size' AS BIGINT) END AS batch_size,
        CASE WHEN NOT json_exists(body, '$.thread_count') THEN 10
             WHEN json_type(body, '$.thread_count') LIKE '%BIGINT'
                 THEN try_cast(body ->> '$.thread_count' AS BIGINT) END AS thread_count,
        coalesce(array_to_string(list_sort(json_keys(body)), ','), '') AS param_keys
    FROM objects
)
SELECT put_id, param_keys IS NOT NULL AS readable, source_name, source_url, batch_size, thread_count, param_keys
FROM payload_puts LEFT JOIN fields USING (put_id)

WITH items AS (
    SELECT *, json_type(try_cast(item AS JSON)) IS NOT DISTINCT FROM 'OBJECT' AS sound FROM side_configs
), members AS (
    SELECT table_name, job_id, job_type, unnest(json_keys(item)) AS attribute,
        unnest(json_extract(item, '$.*')) AS tagged
    FROM items WHERE sound
), decoded AS (
    SELECT *,
        if(json_keys(tagged) = ['S'] AND json_type(tagged, '$.S') = 'VARCHAR', tagged ->> '$.S', NULL)
            AS string_value,
        if(json_keys(tagged) = ['N'] AND json_type(tagged, '$.N') = 'VARCHAR'
            AND (tagged ->> '$.N') SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?',
            try_cast(tagged ->> '$.N' AS DECIMAL(37, 9))::DECIMAL(38, 9), NULL) AS number_value
    FROM members
)
SELECT table_name, job_id, job_type, attribute,
    CASE WHEN string_value IS NOT NULL THEN 'string' WHEN number_value IS NOT NULL THEN 'number'
         ELSE 'invalid' END AS value_kind,
    string_value, number_value
FROM decoded
UNION ALL
SELECT table_name, job_id, job_type, '', 'broken', NULL, NULL FROM items WHERE NOT sound

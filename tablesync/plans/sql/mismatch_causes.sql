-- uses: cells
WITH differing AS (
    SELECT *, column_name IN ('venue_id', 'owner_id') AS is_number,
        if(column_name = 'changed_at', try_cast(value_a AS TIMESTAMP), NULL) AS time_a,
        if(column_name = 'changed_at', try_cast(value_b AS TIMESTAMP), NULL) AS time_b,
        abs(epoch_us(time_a) - epoch_us(time_b)) AS apart,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM cells WHERE absence IS NULL AND value_a IS DISTINCT FROM value_b
)
SELECT column_name,
    CASE WHEN value_a IS NULL OR value_b IS NULL
             THEN if(coalesce(value_a, value_b) = if(is_number, '0', ''), 'null_vs_blank', 'null_vs_value')
         WHEN trim(value_a, ' ') = trim(value_b, ' ') THEN 'padding'
         WHEN translate(trim(value_a, ' '), capitals, lower(capitals))
             = translate(trim(value_b, ' '), capitals, lower(capitals)) THEN 'letter_case'
         WHEN date_trunc('second', time_a) = date_trunc('second', time_b) THEN 'time_precision'
         WHEN apart % 3600000000 = 0 AND apart // 3600000000 BETWEEN 1 AND 14 THEN 'time_shift'
         ELSE 'different_value' END AS cause,
    count(*) AS differences
FROM differing
GROUP BY ALL

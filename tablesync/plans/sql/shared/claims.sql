-- Each request with the claims of its token.
WITH middles AS (
    SELECT *, rtrim(regexp_extract(token, '^[^.]*\.([A-Za-z0-9_-]+={0,2})\.[^.]*$', 1), '=') AS middle
    FROM access_log
), decoded AS (
    SELECT *, try(decode(from_base64(
        translate(middle, '-_', '+/') || repeat('=', (4 - length(middle) % 4) % 4)))::JSON) AS body
    FROM middles
)
SELECT request_id, ts, received_at, url_path, body,
    coalesce(http_method = 'POST' AND url_path = '/logout', false) AS is_logout,
    coalesce(json_type(body) = 'OBJECT', false) AS readable,
    if(json_type(body, '$.sub') = 'VARCHAR', body ->> '$.sub', NULL) AS subject,
    if(json_type(body, '$.iss') = 'VARCHAR', body ->> '$.iss', NULL) AS issuer,
    if(json_type(body, '$.jti') = 'VARCHAR', body ->> '$.jti', NULL) AS jti,
    if(json_type(body, '$.exp') LIKE '%BIGINT', try_cast(body ->> '$.exp' AS BIGINT), NULL) AS expires,
    [r ->> '$' FOR r IN json_extract(body, '$.roles[*]') IF json_type(r) = 'VARCHAR'] AS roles
FROM decoded

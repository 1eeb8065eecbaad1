-- uses: claims
WITH scoped AS (
    SELECT *, if(json_type(body, '$.scope') = 'VARCHAR', string_split(body ->> '$.scope', ' '),
        [s ->> '$' FOR s IN json_extract(body, '$.scope[*]') IF json_type(s) = 'VARCHAR']) AS scopes
    FROM claims
)
SELECT request_id, readable, subject, issuer, jti, expires,
    if(readable, coalesce(array_to_string(list_sort(list_distinct(
        ['SCOPE_' || s FOR s IN scopes IF s <> ''] || ['ROLE_' || r FOR r IN roles IF r <> ''])), ','), ''),
        NULL) AS authorities
FROM scoped

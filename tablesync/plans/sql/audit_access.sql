-- uses: claims
WITH checked AS (
    SELECT *, CASE WHEN NOT readable THEN 'no_token'
                   WHEN issuer IS DISTINCT FROM 'https://auth.example.com' THEN 'wrong_issuer'
                   WHEN expires IS NULL OR expires <= epoch(ts) THEN 'expired'
                   WHEN EXISTS (FROM claims l WHERE l.is_logout AND l.jti = r.jti AND l.ts <= r.ts
                                AND l.expires > epoch(r.ts)) THEN 'revoked'
                   ELSE 'valid' END AS token_state
    FROM claims r
)
SELECT request_id, url_path, token_state,
    CASE WHEN url_path SIMILAR TO '(?s)/|/login|/logout|/logout-page|/(css|oauth2|\.well-known)(/.*)?'
             THEN 'allowed'
         WHEN token_state <> 'valid' THEN 'unauthenticated'
         WHEN url_path SIMILAR TO '(?s)/admin|/api/admin(/.*)?|/api/debug/blocklist'
             AND NOT list_contains(roles, 'ADMIN') THEN 'forbidden'
         WHEN url_path SIMILAR TO '(?s)/user|/api/user(/.*)?' AND NOT list_contains(roles, 'USER')
             THEN 'forbidden'
         ELSE 'allowed' END AS decision
FROM checked

WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY throttle_key ORDER BY ts, alert_id) AS turn
    FROM (SELECT DISTINCT * FROM alert_events)
), walk AS (
    SELECT DISTINCT throttle_key, 0::BIGINT AS turn, NULL::BIGINT AS alert_id, NULL::VARCHAR AS decision,
        NULL::BIGINT AS sent_at, NULL::BIGINT AS sent_id
    FROM alerts
    UNION ALL
    SELECT a.throttle_key, a.turn, a.alert_id,
        CASE WHEN NOT mail_enabled THEN 'DISABLED' WHEN epoch_us(ts) < sent_at + 600000000 THEN 'THROTTLED'
             WHEN send_ok THEN 'SENT' ELSE 'FAILED' END AS verdict,
        if(verdict = 'SENT', epoch_us(ts), sent_at), if(verdict = 'SENT', a.alert_id, sent_id)
    FROM walk w JOIN alerts a ON a.throttle_key IS NOT DISTINCT FROM w.throttle_key AND a.turn = w.turn + 1
)
SELECT alert_id, a.throttle_key, ts, decision, if(decision = 'THROTTLED', sent_id, NULL) AS blocked_by
FROM alerts a JOIN walk USING (alert_id)

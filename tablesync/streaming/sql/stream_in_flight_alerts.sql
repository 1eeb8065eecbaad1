WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY throttle_key ORDER BY ts, alert_id) AS turn,
        epoch_us(ts) + greatest(coalesce(send_ms, 0), 0)::BIGINT * 1000 AS send_end
    FROM (SELECT DISTINCT * FROM alert_events WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000)
), walk AS (
    SELECT DISTINCT throttle_key, 0::BIGINT AS turn, NULL::BIGINT AS alert_id, NULL::VARCHAR AS decided,
        NULL::BIGINT AS last_send, NULL::BIGINT AS last_sent
    FROM alerts
    UNION ALL
    SELECT a.throttle_key, a.turn, a.alert_id,
        CASE WHEN NOT mail_enabled THEN 'DISABLED' WHEN epoch_us(ts) < last_send THEN 'IN_FLIGHT'
             WHEN epoch_us(ts) < last_sent + 600000000 THEN 'THROTTLED'
             WHEN send_ok THEN 'SENT' ELSE 'FAILED' END AS verdict,
        if(verdict IN ('SENT', 'FAILED'), send_end, last_send), if(verdict = 'SENT', send_end, last_sent)
    FROM walk w JOIN alerts a ON a.throttle_key IS NOT DISTINCT FROM w.throttle_key AND a.turn = w.turn + 1
)
SELECT DISTINCT alert_id, a.throttle_key, ts, coalesce(decided, 'LATE') AS decision
FROM alert_events a LEFT JOIN walk USING (alert_id)

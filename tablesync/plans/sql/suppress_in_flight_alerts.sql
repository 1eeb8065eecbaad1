WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY throttle_key ORDER BY ts, alert_id) AS turn,
        [epoch_us(ts) + greatest(coalesce(send_ms, 0), 0)::BIGINT * 1000, alert_id] AS end_and_id
    FROM (SELECT DISTINCT * FROM alert_events)
), walk AS (
    SELECT DISTINCT throttle_key, 0::BIGINT AS turn, NULL::BIGINT AS alert_id, NULL::VARCHAR AS decision,
        NULL::BIGINT[] AS last_send, NULL::BIGINT[] AS last_sent
    FROM alerts
    UNION ALL
    SELECT a.throttle_key, a.turn, a.alert_id,
        CASE WHEN NOT mail_enabled THEN 'DISABLED' WHEN epoch_us(ts) < last_send[1] THEN 'IN_FLIGHT'
             WHEN epoch_us(ts) < last_sent[1] + 600000000 THEN 'THROTTLED'
             WHEN send_ok THEN 'SENT' ELSE 'FAILED' END AS verdict,
        if(verdict IN ('SENT', 'FAILED'), end_and_id, last_send), if(verdict = 'SENT', end_and_id, last_sent)
    FROM walk w JOIN alerts a ON a.throttle_key IS NOT DISTINCT FROM w.throttle_key AND a.turn = w.turn + 1
)
SELECT alert_id, a.throttle_key, ts, decision,
    CASE decision WHEN 'IN_FLIGHT' THEN last_send[2] WHEN 'THROTTLED' THEN last_sent[2] END AS blocked_by
FROM alerts a JOIN walk USING (alert_id)

SELECT insert_seq, p.user_id, event_time, amount, count(DISTINCT window_start) AS alert_windows,
       max(risk_score) AS peak_score, max(calculated_at) AS last_alert_at
FROM $conformed_payments p
JOIN $utc_alerts a
  ON a.user_id = p.user_id
     AND event_time >= calculated_at AND event_time < calculated_at + INTERVAL 1 HOUR
GROUP BY ALL

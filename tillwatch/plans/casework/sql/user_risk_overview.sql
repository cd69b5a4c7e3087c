SELECT user_id, count(insert_seq) AS payment_count,
       coalesce(sum(exact_amount), 0)::DOUBLE AS total_amount,
       count(DISTINCT merchant_id) AS merchants, count(DISTINCT device_fingerprint) AS devices,
       max(event_time) AS last_payment_at, count(DISTINCT window_start) AS alert_windows,
       max(risk_score) AS peak_score, count(archive_name) AS archived_rows,
       min(archived_at) AS first_archived_at
FROM (SELECT * FROM $current_payments
      UNION ALL BY NAME
      SELECT * FROM $utc_alerts
      UNION ALL BY NAME
      SELECT user_id, archive_name, event_time AS archived_at FROM $utc_archive_rows)
WHERE user_id IS NOT NULL
GROUP BY ALL

WITH paid AS $current_payments
SELECT (SELECT count(*) FROM paid) AS transactions_total,
       (SELECT count(*) FROM paid WHERE event_time >= '2026-03-04 23:59:00')
           AS transactions_last_minute,
       (SELECT count(*) FROM $utc_alerts WHERE calculated_at >= '2026-03-04 23:00:00')
           AS anomalies_last_hour,
       (SELECT max(event_time) FROM paid)::VARCHAR AS latest_event_time

WITH paid AS (
    SELECT date_trunc('hour', event_time) AS hour_start,
           count(DISTINCT (user_id, event_time, transaction_id)) AS kept, count(*) AS sent,
           sum(exact_amount)::DOUBLE AS amount
    FROM $decoded_messages
    GROUP BY ALL
),
raised AS (
    SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS alerts
    FROM $risk_alert_stream
    GROUP BY ALL
)
SELECT hour_start, coalesce(kept, 0) AS stored_payments, coalesce(sent, 0) AS rollup_count,
       coalesce(amount, 0) AS rollup_amount, coalesce(alerts, 0) AS alert_count
FROM paid FULL JOIN raised USING (hour_start)

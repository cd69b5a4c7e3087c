SELECT merchant_id, date_trunc('hour', event_time) AS hour_start,
       sum(exact_amount)::DOUBLE AS total_amount, count(*) AS transaction_count
FROM $current_payments
GROUP BY ALL

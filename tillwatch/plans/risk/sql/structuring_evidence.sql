SELECT insert_seq, transaction_id, user_id, event_time, amount, count(*)::INT AS windows,
       min(window_start) AS first_window_start, max(total_amount) AS peak_total
FROM $payment_windows
WHERE by_structuring
GROUP BY ALL

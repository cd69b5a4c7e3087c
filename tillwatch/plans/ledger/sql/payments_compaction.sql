SELECT insert_seq, transaction_id, user_id, amount, currency, merchant_id, location, latitude,
       longitude, device_fingerprint, timestamp_ms, event_time, event_time::DATE AS event_date
FROM $current_payments

SELECT DISTINCT transaction_id, user_id, amount, currency, merchant_id, location, latitude,
       longitude, device_fingerprint, timestamp_ms
FROM $conformed_payments

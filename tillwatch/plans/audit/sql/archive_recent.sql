SELECT user_id, merchant_id, amount, currency, location, latitude, longitude, event_time
FROM $current_payments
WHERE event_time >= '2026-03-04 23:00:00'

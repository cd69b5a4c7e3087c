SELECT transaction_id, user_id, amount, currency, merchant_id, location, latitude, longitude,
       device_fingerprint, timestamp_ms, event_time, event_time::DATE AS event_date
FROM $decoded_messages
QUALIFY row_number() OVER (PARTITION BY user_id, event_time, transaction_id
                           ORDER BY log_time DESC, log_partition DESC, log_offset DESC) = 1

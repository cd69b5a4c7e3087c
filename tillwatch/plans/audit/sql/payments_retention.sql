SELECT insert_seq, transaction_id, user_id, amount, currency, merchant_id, location, latitude,
       longitude, device_fingerprint, timestamp_ms, event_time,
       CASE WHEN event_time < TIMESTAMP '2026-03-04' THEN 'archive' ELSE 'live' END AS tier,
       CASE WHEN greatest(event_time, inserted_at) < TIMESTAMP '2026-03-03' THEN 1
            WHEN event_time < TIMESTAMP '2026-03-04' THEN 2 END AS moved_in_run
FROM $current_payments

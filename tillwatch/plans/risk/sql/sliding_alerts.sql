-- The alerts of the caller's relation "scored".
SELECT user_id, window_start, window_end, total_amount AS total_amount_60s,
       transaction_count AS transaction_count_60s, distinct_devices AS distinct_devices_60s,
       geo_spread_km,
       least(30 * total_amount / 8000 + 15 * transaction_count / 5 + 15 * distinct_devices / 3
             + 80 * by_structuring::INT + 80 * velocity_kmh / 1000, 100) AS risk_score,
       CASE WHEN by_travel THEN 'impossible_travel'
            WHEN by_structuring THEN 'structuring_burst'
            WHEN by_devices THEN 'device_fanout'
            WHEN by_amount AND by_count THEN 'high_amount_and_velocity'
            WHEN by_amount THEN 'high_amount'
            WHEN by_count THEN 'high_transaction_velocity' END AS reason
FROM $sliding_measures
WHERE by_any

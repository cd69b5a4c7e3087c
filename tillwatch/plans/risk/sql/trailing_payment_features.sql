SELECT insert_seq, user_id, event_time, total_amount, transaction_count, distinct_devices,
       max_single_amount, geo_spread_km, time_spread_sec
FROM $trailing_measures

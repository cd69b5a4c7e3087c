SELECT user_id, window_start, window_end, total_amount, transaction_count, distinct_devices,
       max_single_amount, latitude_spread, longitude_spread, time_spread_sec, geo_spread_km,
       velocity_kmh, by_structuring::INT AS is_structuring
FROM $current_windows

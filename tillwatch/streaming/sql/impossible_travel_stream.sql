SELECT insert_seq, lag(insert_seq) OVER trail AS previous_seq, user_id, event_time,
       111 * sqrt((latitude - lag(latitude) OVER trail) ** 2
                  + (longitude - lag(longitude) OVER trail) ** 2) AS distance_km,
       sec - lag(sec) OVER trail AS elapsed_s,
       CASE WHEN elapsed_s = 0 THEN if(distance_km > 10, 9999, 0)
            ELSE 3600 * distance_km / elapsed_s END AS velocity_kmh
FROM $conformed_payments
WINDOW trail AS (PARTITION BY user_id ORDER BY timestamp_ms, insert_seq)
QUALIFY velocity_kmh >= 1000

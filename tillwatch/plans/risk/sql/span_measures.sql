-- The risk measures and rules of each "span" of a user, over the caller's relation "members".
SELECT *,
       111 * sqrt(latitude_spread * latitude_spread + longitude_spread * longitude_spread)
           AS geo_spread_km,
       CASE WHEN time_spread_sec = 0 THEN if(geo_spread_km > 10, 9999, 0)
            ELSE 3600 * geo_spread_km / time_spread_sec END AS velocity_kmh,
       total_amount >= 8000 AS by_amount,
       transaction_count >= 5 AS by_count,
       distinct_devices >= 3 AS by_devices,
       velocity_kmh >= 1000 AS by_travel,
       transaction_count >= 3 AND total_amount >= 9000 AND max_single_amount < 10000
           AS by_structuring,
       by_amount OR by_count OR by_devices OR by_travel OR by_structuring AS by_any
FROM (
    SELECT user_id, span, sum(exact_amount)::DOUBLE AS total_amount, count(*) AS transaction_count,
           count(DISTINCT device_fingerprint) AS distinct_devices, max(amount) AS max_single_amount,
           max(latitude) - min(latitude) AS latitude_spread,
           max(longitude) - min(longitude) AS longitude_spread,
           max(sec) - min(sec) AS time_spread_sec
    FROM members
    GROUP BY ALL
)

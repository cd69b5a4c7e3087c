WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-05',
                                  INTERVAL 10 SECOND)) AS tick
),
known AS (
    SELECT min(inserted_at) AS known_at, event_time + INTERVAL 1 MINUTE AS fresh_until
    FROM $conformed_payments
    GROUP BY user_id, event_time, transaction_id
),
totals AS (SELECT DISTINCT known_at, count(*) OVER (ORDER BY known_at) AS so_far FROM known),
fresh AS (
    SELECT tick, count(*) AS paid
    FROM ticks JOIN known ON tick BETWEEN known_at AND fresh_until
    GROUP BY ALL
),
raised AS (
    SELECT tick, count(*) AS alerts
    FROM ticks JOIN $utc_alerts ON tick BETWEEN calculated_at AND calculated_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT tick, coalesce(so_far, 0) AS transactions_total,
       coalesce(paid, 0) AS transactions_last_minute, coalesce(alerts, 0) AS anomalies_last_hour
FROM ticks
ASOF LEFT JOIN totals ON tick >= known_at
LEFT JOIN fresh USING (tick)
LEFT JOIN raised USING (tick)

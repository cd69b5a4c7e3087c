WITH versions AS (
    SELECT user_id, event_time,
           (amount, currency, merchant_id, location, latitude, longitude, device_fingerprint,
            timestamp_ms) AS fields,
           lag(fields) OVER (PARTITION BY user_id, sec, transaction_id
                             ORDER BY insert_seq) AS before
    FROM $conformed_payments
)
SELECT event_time::DATE AS event_date, count(*) AS inserted_rows,
       count(*) FILTER (before IS NULL) AS kept_rows,
       count(*) FILTER (before = fields) AS redeliveries,
       count(*) FILTER (before <> fields) AS corrections,
       count(DISTINCT user_id) AS users
FROM versions
GROUP BY ALL

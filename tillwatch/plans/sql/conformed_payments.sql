-- Every insert with its defaults. "sec" is the event time in epoch seconds.
SELECT * REPLACE (coalesce(currency, 'USD') AS currency,
                  coalesce(latitude, 0) AS latitude,
                  coalesce(longitude, 0) AS longitude,
                  make_timestamp(epoch_us(inserted_at)) AS inserted_at),
       timestamp_ms // 1000 AS sec,
       make_timestamp(timestamp_ms // 1000 * 1000000) AS event_time,
       amount::DECIMAL(18, 2) AS exact_amount
FROM payments

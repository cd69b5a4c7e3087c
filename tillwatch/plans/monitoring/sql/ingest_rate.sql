WITH blocks AS (
    SELECT (place - 1) // 5000 + 1 AS block_number, count(*) AS block_rows, max(place) AS produced,
           max(inserted_at) AS ended_at, min(inserted_at) AS first_at
    FROM (SELECT *, row_number() OVER (ORDER BY insert_seq) AS place FROM $conformed_payments)
    GROUP BY ALL
)
SELECT * EXCLUDE (first_at),
       greatest(date_diff('microsecond', lag(ended_at, 1, first_at) OVER (ORDER BY block_number),
                          ended_at) / 1e6, 0.001) AS elapsed_s,
       block_rows / elapsed_s AS rows_per_s
FROM blocks

WITH marked AS (
    SELECT inserted_at, sec, unnest([1, 5, 10, 30, 60]) AS delay_minutes,
           max(sec) OVER (ORDER BY insert_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newest
    FROM $conformed_payments
),
judged AS (
    SELECT *, len([step FOR step IN range(1, 11)
                   IF (sec // 60 + step) * 60 <= newest - 60 * delay_minutes]) AS missed
    FROM marked
)
SELECT delay_minutes, date_trunc('hour', inserted_at) AS hour_start, count(*) AS arrived,
       count(*) FILTER (missed BETWEEN 1 AND 9) AS partly_lost,
       count(*) FILTER (missed = 10) AS fully_lost, sum(missed)::BIGINT AS missed_windows
FROM judged
GROUP BY ALL

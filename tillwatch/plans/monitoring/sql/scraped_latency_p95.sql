WITH buckets AS (
    SELECT window_end, route AS label, le::DOUBLE AS bound, sum(increase) AS reached
    FROM (SELECT *, minute_end + to_minutes(unnest(range(5))) AS window_end FROM $counter_steps)
    WHERE metric = 'request_seconds_bucket' AND le IS NOT NULL
    GROUP BY ALL
)
SELECT * RENAME (label AS route) FROM $interpolated_p95

WITH buckets AS (
    SELECT window_end, path AS label, le::DOUBLE AS bound,
           count(*) FILTER (duration_s <= le::DOUBLE) AS reached
    FROM (SELECT *, date_trunc('minute', requested_at)
                    + to_minutes(unnest(range(1, 6))) AS window_end
          FROM $bounded_requests)
    GROUP BY ALL
)
SELECT * RENAME (label AS path) FROM $interpolated_p95

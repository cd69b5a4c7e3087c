WITH scrapes AS (
    SELECT DISTINCT instance_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at
    FROM metric_samples
),
resets AS (
    SELECT DISTINCT instance_id, scraped_at, true AS fell
    FROM $counter_steps
    WHERE metric = 'requests_total' AND reading < before
)
SELECT instance_id, scraped_at,
       lag(scraped_at) OVER (PARTITION BY instance_id ORDER BY scraped_at) AS previous_at,
       date_diff('microsecond', previous_at, scraped_at) / 1e6 AS gap_s,
       fell IS NOT NULL AS restarted
FROM scrapes LEFT JOIN resets USING (instance_id, scraped_at)
QUALIFY restarted OR gap_s > 15

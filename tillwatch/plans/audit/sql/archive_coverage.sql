WITH live AS (SELECT user_id, merchant_id, amount, event_time FROM $current_payments),
archived AS (
    SELECT * FROM (SELECT user_id, merchant_id, amount, event_time FROM $utc_archive_rows)
    WHERE COLUMNS(*) IS NOT NULL
),
entries AS (
    SELECT *, 'both' AS place FROM (FROM live INTERSECT FROM archived)
    UNION ALL SELECT *, 'live' FROM (FROM live EXCEPT FROM archived)
    UNION ALL SELECT *, 'archive' FROM (FROM archived EXCEPT FROM live)
)
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (place = 'both') AS in_both,
       count(*) FILTER (place = 'live') AS live_only,
       count(*) FILTER (place = 'archive') AS archive_only,
       round(coalesce(sum(amount) FILTER (place = 'live'), 0), 2) AS live_only_amount
FROM entries
GROUP BY ALL

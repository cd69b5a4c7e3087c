SELECT minute_end AS window_end, route, status_code, sum(increase) AS requests,
       sum(increase) / 60 AS per_second
FROM $counter_steps
WHERE metric = 'requests_total'
GROUP BY ALL

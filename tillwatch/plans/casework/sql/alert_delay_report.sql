SELECT date_trunc('hour', window_end) AS hour_start, count(*) AS alerts,
       count(*) FILTER (copies > 1) AS stored_again,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_s,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_s,
       max(delay) AS max_s
FROM (SELECT window_end, count(*) AS copies,
             date_diff('second', window_end, min(calculated_at)) AS delay
      FROM $utc_alerts GROUP BY user_id, window_start, window_end)
GROUP BY ALL

SELECT merchant_id, max(event_time) AS latest_event_time,
       date_diff('millisecond', max(event_time), TIMESTAMP '2026-03-05') AS lag_ms,
       nullif(max(pause), 0) AS longest_silence_s
FROM (SELECT *, sec - lag(sec) OVER (PARTITION BY merchant_id ORDER BY sec) AS pause
      FROM $conformed_payments)
GROUP BY ALL

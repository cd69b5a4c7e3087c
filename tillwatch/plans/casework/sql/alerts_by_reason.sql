SELECT *, alerts / sum(alerts) OVER (PARTITION BY hour_start) AS share_of_hour
FROM (SELECT date_trunc('hour', window_start) AS hour_start, reason, count(*) AS alerts,
             count(DISTINCT user_id) AS users, avg(risk_score) AS mean_score,
             max(risk_score) AS max_score
      FROM $utc_alerts GROUP BY ALL)

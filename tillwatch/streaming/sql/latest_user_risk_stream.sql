SELECT user_id, calculated_at, window_start, risk_score, reason,
       count(*) OVER (PARTITION BY user_id) AS alert_rows,
       max(risk_score) OVER (PARTITION BY user_id) AS peak_score
FROM $ranked_alerts
QUALIFY recency_rank = 1

SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY recency_rank DESC)::INT AS point,
       calculated_at, window_start, risk_score, reason
FROM $ranked_alerts
WHERE recency_rank <= 24

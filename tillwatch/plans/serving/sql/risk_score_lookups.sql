SELECT lookup_id, recency_rank, user_id, window_start::VARCHAR AS window_start,
       window_end::VARCHAR AS window_end, total_amount_60s, transaction_count_60s,
       distinct_devices_60s, geo_spread_km, risk_score, reason,
       calculated_at::VARCHAR AS calculated_at
FROM lookups
JOIN $lookup_validation USING (lookup_id)
JOIN $ranked_alerts ON user_id = subject_id AND recency_rank <= effective_limit
WHERE kind = 'risk_scores'

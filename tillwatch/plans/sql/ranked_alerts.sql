SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY calculated_at DESC, window_start DESC, window_end DESC, total_amount_60s DESC,
             transaction_count_60s DESC, distinct_devices_60s DESC, geo_spread_km DESC,
             risk_score DESC, reason DESC)::INT AS recency_rank
FROM $utc_alerts

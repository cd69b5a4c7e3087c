SELECT lookup_id, recency_rank, merchant_id, hour_start::VARCHAR AS hour_start, total_amount,
       transaction_count
FROM lookups
JOIN $lookup_validation USING (lookup_id)
JOIN $ranked_hours ON merchant_id = subject_id AND recency_rank <= effective_limit
WHERE kind = 'merchant_stats'

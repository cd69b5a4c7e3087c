SELECT merchant_id, row_number() OVER (PARTITION BY merchant_id ORDER BY hour_start)::INT AS point,
       hour_start, total_amount, transaction_count
FROM $ranked_hours
WHERE recency_rank <= 24

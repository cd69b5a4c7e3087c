SELECT merchant_id, hour_start,
       inserted.transaction_count AS raw_count, inserted.total_amount AS raw_amount,
       coalesce(merged.transaction_count, 0) AS true_count,
       coalesce(merged.total_amount, 0) AS true_amount,
       true_count - raw_count AS count_repair, round(true_amount - raw_amount, 2) AS amount_repair
FROM $merchant_rollup_stream inserted
LEFT JOIN $merchant_hourly merged USING (merchant_id, hour_start)
WHERE true_count <> raw_count

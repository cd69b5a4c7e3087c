SELECT user_id, window_start, if(inserted.by_any, 'raised', 'hidden') AS effect,
       inserted.transaction_count AS raw_count, inserted.total_amount AS raw_total,
       merged.transaction_count AS current_count, merged.total_amount AS current_total
FROM (WITH scored AS $conformed_payments SELECT * FROM $sliding_measures) inserted
JOIN $current_windows merged USING (user_id, window_start)
WHERE inserted.by_any <> merged.by_any

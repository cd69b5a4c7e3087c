SELECT merchant_id, hour_start, round(sum(total_amount), 2) AS total_amount,
       sum(transaction_count)::BIGINT AS transaction_count, sum(added)::BIGINT AS added_count
FROM (SELECT *, 0 AS added FROM $rollup_compaction
      UNION ALL
      SELECT *, transaction_count FROM $merchant_rollup_stream)
GROUP BY ALL

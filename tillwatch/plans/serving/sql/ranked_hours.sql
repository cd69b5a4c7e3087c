SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY hour_start DESC)::INT AS recency_rank
FROM $rollup_compaction

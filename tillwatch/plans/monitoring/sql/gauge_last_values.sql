SELECT instance_id, metric, sample_value,
       if(sample_value IS NULL, NULL, make_timestamp(epoch_us(s.scraped_at))) AS scraped_at
FROM metric_samples s
WHERE metric IN ('transactions_total', 'transactions_last_minute', 'anomalies_last_hour')
QUALIFY row_number() OVER (PARTITION BY instance_id, metric
                           ORDER BY sample_value IS NULL, s.scraped_at DESC, sample_value DESC) = 1

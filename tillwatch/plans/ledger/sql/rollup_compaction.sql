SELECT merchant_id, make_timestamp(epoch_us(hour_start)) AS hour_start,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       sum(transaction_count)::BIGINT AS transaction_count
FROM merchant_partials
GROUP BY ALL

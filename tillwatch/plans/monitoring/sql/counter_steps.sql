SELECT *, lag(reading) OVER (PARTITION BY metric, instance_id, http_method, route, status_code, le
                             ORDER BY scraped_at) AS before,
       CASE WHEN before IS NULL THEN 0 WHEN reading < before THEN reading
            ELSE reading - before END AS increase,
       date_trunc('minute', scraped_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute_end
FROM (SELECT metric, instance_id, http_method, route, status_code, le,
             make_timestamp(epoch_us(scraped_at)) AS scraped_at, max(sample_value) AS reading
      FROM metric_samples WHERE sample_value IS NOT NULL GROUP BY ALL)

SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
                  make_timestamp(epoch_us(window_end)) AS window_end,
                  make_timestamp(epoch_us(calculated_at)) AS calculated_at)
FROM stored_alerts

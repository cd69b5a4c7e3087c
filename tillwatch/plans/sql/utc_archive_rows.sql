SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM archive_rows

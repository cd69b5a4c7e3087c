SELECT * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time),
       CASE WHEN octet_length(msg_value) >= 5 AND hex(msg_value) LIKE '00%'
            THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id,
       hex(msg_value)[11:] AS body_hex
FROM payment_topic

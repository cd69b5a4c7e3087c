SELECT log_partition, log_offset,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN schema_id IS NULL THEN 'bad_frame'
            WHEN schema_id NOT IN (SELECT schema_id FROM payload_schemas) THEN 'unknown_schema'
            ELSE 'bad_body' END AS cause,
       octet_length(msg_value) AS value_bytes
FROM $framed_messages ANTI JOIN $decoded_messages USING (log_partition, log_offset)

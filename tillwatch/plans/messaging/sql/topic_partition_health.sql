WITH logs AS (
    SELECT 'payment_topic' AS topic, * FROM payment_topic
    UNION ALL BY NAME
    SELECT 'alert_topic' AS topic, * FROM alert_topic
)
SELECT topic, log_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       messages - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
       max(of_key) AS top_key_messages
FROM (SELECT *, count(msg_key) OVER (PARTITION BY topic, log_partition, msg_key) AS of_key
      FROM logs)
GROUP BY topic, log_partition

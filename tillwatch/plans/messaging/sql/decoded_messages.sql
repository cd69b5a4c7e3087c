-- Reads one Avro field per recursion step off the front of the body, written in hexadecimal.
WITH RECURSIVE fields AS (
    SELECT schema_id, field.key::INT AS place, field.value->>'name' AS name,
           field.value->>'type' AS kind, count(*) OVER (PARTITION BY schema_id) AS places
    FROM payload_schemas, json_each(schema_json, '$$.fields') field
),
reading AS (
    SELECT log_partition, log_offset, log_time, schema_id, 0 AS place, body_hex AS rest,
           map {}::MAP(VARCHAR, VARCHAR) AS found, false AS complete
    FROM $framed_messages
    UNION ALL
    SELECT log_partition, log_offset, log_time, schema_id, place + 1, rest[used + 1:],
           map_concat(found, map([name], [content])), place + 1 = places
    FROM (
        SELECT *,
               CASE kind WHEN 'double' THEN 16 WHEN 'long' THEN length(varint)
                    ELSE length(varint) + 2 * if(number BETWEEN 0 AND length(rest), number, NULL)
               END AS used,
               CASE kind
                   WHEN 'long' THEN number::VARCHAR
                   WHEN 'string' THEN try(decode(unhex(rest[length(varint) + 1:used])))
                   ELSE try(unhex(array_to_string(
                                list_reverse(regexp_extract_all(rest[:16], '..')), ''))
                            ::BIT::DOUBLE::VARCHAR)
               END AS content
        FROM (
            SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag // 2) - 1)::BIGINT AS number
            FROM (
                SELECT *, regexp_extract(rest, '^(?:[89A-F].){0,9}[0-7].') AS varint,
                       list_sum([(('0x' || digit)::INT % 128)::HUGEINT << (7 * (i - 1))
                                 FOR digit, i IN regexp_extract_all(varint, '..')])
                           % (1::HUGEINT << 64) AS zigzag
                FROM reading JOIN fields USING (schema_id, place))))
    WHERE content IS NOT NULL AND used <= length(rest)
)
SELECT log_partition, log_offset, schema_id,
       found['transaction_id'] AS transaction_id, found['user_id'] AS user_id,
       found['amount']::DOUBLE AS amount, coalesce(found['currency'], 'USD') AS currency,
       found['merchant_id'] AS merchant_id, found['location'] AS location,
       coalesce(found['latitude']::DOUBLE, 0) AS latitude,
       coalesce(found['longitude']::DOUBLE, 0) AS longitude,
       found['device_fingerprint'] AS device_fingerprint,
       found['timestamp_ms']::BIGINT AS timestamp_ms,
       make_timestamp(timestamp_ms // 1000 * 1000000) AS event_time,
       log_time, timestamp_ms // 1000 AS sec, amount::DECIMAL(18, 2) AS exact_amount
FROM reading
WHERE complete AND rest = ''

WITH versions AS (
    SELECT schema_id, schema_json->>'$$.fields[*].name' AS names,
           ['transaction_id', 'user_id', 'amount', 'currency', 'merchant_id', 'location',
            'latitude', 'longitude', 'device_fingerprint', 'timestamp_ms'] AS expected
    FROM payload_schemas
),
traffic AS (
    SELECT schema_id, count(*) AS sent, min(log_time) AS first_seen, max(log_time) AS last_seen
    FROM $framed_messages
    WHERE schema_id IS NOT NULL
    GROUP BY ALL
)
SELECT schema_id, names IS NOT NULL AS registered,
       array_to_string(list_sort([x FOR x IN expected IF x NOT IN names]), ',') AS missing_fields,
       array_to_string(list_sort([x FOR x IN names IF x NOT IN expected]), ',') AS extra_fields,
       coalesce(sent, 0) AS messages, first_seen, last_seen
FROM versions FULL JOIN traffic USING (schema_id)

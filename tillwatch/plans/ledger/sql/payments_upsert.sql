WITH both_sides AS (
    SELECT * EXCLUDE (insert_seq, event_date), false AS from_log FROM $payments_compaction
    UNION ALL
    SELECT * EXCLUDE (event_date), true FROM $payment_ingest_stream
)
SELECT * EXCLUDE (from_log),
       CASE WHEN count(*) OVER payment = 2 THEN 'replaced'
            WHEN from_log THEN 'inserted' ELSE 'kept' END AS outcome
FROM both_sides
WINDOW payment AS (PARTITION BY user_id, event_time, transaction_id)
QUALIFY from_log = bool_or(from_log) OVER payment

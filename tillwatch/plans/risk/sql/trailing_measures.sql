WITH paid AS $current_payments,
members AS (
    SELECT own.insert_seq AS span, other.*
    FROM paid own JOIN paid other
      ON other.user_id = own.user_id AND other.sec BETWEEN own.sec - 599 AND own.sec
)
SELECT paid.insert_seq, paid.transaction_id, paid.event_time, measures.*
FROM paid JOIN $span_measures measures ON measures.span = paid.insert_seq

SELECT * FROM $conformed_payments
QUALIFY insert_seq = max(insert_seq) OVER (PARTITION BY user_id, sec, transaction_id)

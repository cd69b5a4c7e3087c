SELECT * EXCLUDE (log_time, sec, exact_amount) FROM $decoded_messages

SELECT insert_seq, c.currency, c.latitude, c.longitude,
       (p.currency IS NULL)::INT + (p.latitude IS NULL)::INT + (p.longitude IS NULL)::INT
           AS defaults_used,
       event_time,
       strftime(event_time, '%Y%m%d')::INT AS event_day,
       regexp_full_match(p.user_id, '[A-Za-z0-9_-]{1,80}') AS user_id_valid,
       regexp_full_match(p.merchant_id, '[A-Za-z0-9_-]{1,80}') AS merchant_id_valid
FROM payments p JOIN $conformed_payments c USING (insert_seq)

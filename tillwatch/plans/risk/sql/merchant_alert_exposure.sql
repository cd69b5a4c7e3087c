SELECT merchant_id, count(*) AS payment_count, sum(exact_amount)::DOUBLE AS total_amount,
       count(*) FILTER (alerted) AS alerted_count,
       coalesce(sum(exact_amount) FILTER (alerted), 0)::DOUBLE AS alerted_amount,
       count(DISTINCT user_id) FILTER (alerted) AS alerted_users
FROM (SELECT insert_seq, merchant_id, user_id, exact_amount, bool_or(by_any) AS alerted
      FROM $payment_windows GROUP BY ALL)
GROUP BY ALL

SELECT lookup_id,
       CASE WHEN coalesce(kind, '') NOT IN ('merchant_stats', 'risk_scores', 'user_history')
                THEN 'unknown_kind'
            WHEN kind = 'merchant_stats' AND row_limit NOT BETWEEN 1 AND 168 THEN 'bad_limit'
            WHEN kind = 'risk_scores' AND row_limit NOT BETWEEN 1 AND 100 THEN 'bad_limit'
            WHEN regexp_full_match(subject_id, '[A-Za-z0-9_-]{1,80}') THEN 'ok'
            ELSE 'bad_id' END AS outcome,
       CASE WHEN outcome = 'ok' AND kind <> 'user_history'
            THEN coalesce(row_limit, if(kind = 'merchant_stats', 24, 20))
       END::INT AS effective_limit
FROM lookups

SELECT user_id, merchant_id, amount, currency, location, latitude, longitude,
       strftime(archived.event_time, '%Y-%m-%dT%H:%M:%S') AS event_time,
       rank() OVER (PARTITION BY user_id ORDER BY archived.event_time DESC NULLS LAST)
           AS recency_rank
FROM $utc_archive_rows archived
WHERE user_id IN (SELECT subject_id FROM lookups JOIN $lookup_validation USING (lookup_id)
                  WHERE kind = 'user_history' AND outcome = 'ok')

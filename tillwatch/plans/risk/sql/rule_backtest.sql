WITH flags AS (
    SELECT insert_seq, verdict, rule_name, bool_or(holds) AS flagged
    FROM (SELECT insert_seq, verdict,
                 unnest(['amount', 'count', 'devices', 'travel', 'structuring', 'any'])
                     AS rule_name,
                 unnest([by_amount, by_count, by_devices, by_travel, by_structuring, by_any])
                     AS holds
          FROM $payment_windows JOIN $verdicts USING (transaction_id))
    GROUP BY ALL
)
SELECT rule_name,
       count(*) FILTER (flagged AND verdict) AS caught,
       count(*) FILTER (NOT flagged AND verdict) AS missed,
       count(*) FILTER (flagged AND NOT verdict) AS false_alarms,
       count(*) FILTER (NOT flagged AND NOT verdict) AS cleared
FROM (SELECT unnest(['amount', 'count', 'devices', 'travel', 'structuring', 'any']) AS rule_name)
LEFT JOIN flags USING (rule_name)
GROUP BY ALL

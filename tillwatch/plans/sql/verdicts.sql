SELECT transaction_id, first(is_fraud ORDER BY labeled_at DESC, is_fraud DESC) AS verdict
FROM fraud_labels
WHERE is_fraud IS NOT NULL
GROUP BY ALL

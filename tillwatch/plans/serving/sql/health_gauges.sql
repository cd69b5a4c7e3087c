SELECT metric, value
FROM $realtime_throughput
UNPIVOT (value FOR metric IN (transactions_total, transactions_last_minute, anomalies_last_hour))

WITH asked AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at
    FROM api_requests
    WHERE route = '/v2/throughput' AND status_code = 200
),
newest AS (
    SELECT DISTINCT inserted_at, max(event_time) OVER (ORDER BY inserted_at) AS latest_event_time
    FROM $conformed_payments
)
SELECT request_id, requested_at, latest_event_time,
       date_diff('microsecond', latest_event_time, requested_at) / 1000 AS lag_ms
FROM asked ASOF LEFT JOIN newest ON requested_at >= inserted_at

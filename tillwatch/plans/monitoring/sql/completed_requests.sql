SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at),
       coalesce(route, url_path) AS path
FROM api_requests
WHERE status_code IS NOT NULL AND duration_s IS NOT NULL

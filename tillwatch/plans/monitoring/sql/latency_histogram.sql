SELECT http_method, path, le, count(*) FILTER (duration_s <= le::DOUBLE) AS requests,
       sum(duration_s) AS total_seconds
FROM $bounded_requests
GROUP BY ALL

SELECT window_end, path, status_code, count(*) AS requests, count(*) / 60 AS per_second
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, requested_at)
                + to_seconds(unnest(range(10, 70, 10))) AS window_end
      FROM $completed_requests)
GROUP BY ALL

SELECT http_method, path, status_code, count(*) AS requests FROM $completed_requests GROUP BY ALL

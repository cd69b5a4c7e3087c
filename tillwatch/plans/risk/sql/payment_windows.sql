-- Each current payment with each of its ten windows.
SELECT p.*, w.* EXCLUDE (user_id)
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS span
      FROM $current_payments) p
JOIN $current_windows w ON w.user_id = p.user_id AND w.window_start = p.span

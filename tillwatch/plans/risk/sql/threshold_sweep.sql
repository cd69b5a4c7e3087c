WITH settings AS (
    SELECT *, unnest([2, 3, 5]) AS device_threshold
    FROM (SELECT *, unnest([3, 5, 10]) AS count_threshold
          FROM (SELECT unnest([4000, 8000, 16000]) AS amount_threshold))
)
SELECT settings.*, count(user_id) AS alerts, count(DISTINCT user_id) AS users
FROM settings LEFT JOIN $current_windows
  ON total_amount >= amount_threshold OR transaction_count >= count_threshold
     OR distinct_devices >= device_threshold OR by_travel OR by_structuring
GROUP BY ALL

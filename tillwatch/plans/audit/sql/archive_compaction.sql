SELECT user_id, merchant_id, amount, max(currency) AS currency, max(location) AS location,
       max(latitude) AS latitude, max(longitude) AS longitude, event_time,
       count(*) AS copies, count(DISTINCT archive_name) AS archives
FROM $utc_archive_rows
GROUP BY ALL

WITH scored AS MATERIALIZED $decoded_messages
SELECT * FROM $sliding_alerts
WHERE window_end <= (SELECT max(event_time) FROM scored) - INTERVAL 10 MINUTE

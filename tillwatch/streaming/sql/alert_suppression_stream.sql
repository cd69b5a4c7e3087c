WITH RECURSIVE alerts AS (
    SELECT user_id, window_start, max(risk_score) AS risk_score,
           row_number() OVER (PARTITION BY user_id ORDER BY window_start) AS place
    FROM $utc_alerts
    GROUP BY user_id, window_start
),
followed AS (
    SELECT own.*, later.place AS next_place
    FROM alerts own
    ASOF LEFT JOIN alerts later
      ON own.user_id = later.user_id AND own.window_start + INTERVAL 10 MINUTE <= later.window_start
),
notices AS (
    SELECT *, 1::BIGINT AS notice_number, 0::BIGINT AS suppressed_before
    FROM followed WHERE place = 1
    UNION ALL
    SELECT f.*, n.notice_number + 1, f.place - n.place - 1
    FROM notices n JOIN followed f ON f.user_id = n.user_id AND f.place = n.next_place
)
SELECT user_id, window_start, risk_score, notice_number, suppressed_before FROM notices

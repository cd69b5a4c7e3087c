WITH openers AS (
    SELECT DISTINCT user_id, window_start AS episode_start
    FROM $utc_alerts own
    WHERE NOT EXISTS (
        SELECT 1 FROM $utc_alerts other
        WHERE other.user_id = own.user_id
          AND other.window_start < own.window_start AND own.window_start < other.window_end)
)
SELECT a.user_id, episode_start, max(window_end) AS episode_end, count(*) AS alert_rows,
       count(DISTINCT window_start) AS windows, max(risk_score) AS peak_score,
       first(reason ORDER BY risk_score DESC, window_start, reason) AS peak_reason
FROM $utc_alerts a
ASOF JOIN openers o ON a.user_id = o.user_id AND a.window_start >= o.episode_start
GROUP BY ALL

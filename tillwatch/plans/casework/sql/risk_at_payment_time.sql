WITH newest AS (
    SELECT * FROM $utc_alerts
    QUALIFY row_number() OVER (PARTITION BY user_id, calculated_at
                               ORDER BY window_start DESC, risk_score DESC, reason DESC) = 1
)
SELECT insert_seq, p.user_id, event_time, calculated_at, risk_score, reason,
       date_diff('second', calculated_at, event_time) AS alert_age_s
FROM $current_payments p
ASOF LEFT JOIN newest a ON a.user_id = p.user_id AND p.event_time >= a.calculated_at

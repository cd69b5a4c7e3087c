WITH last_stored AS (
    SELECT * FROM $utc_alerts
    QUALIFY row_number() OVER (
        PARTITION BY user_id, window_start ORDER BY calculated_at DESC, risk_score DESC) = 1
)
SELECT alert_date,
       row_number() OVER (PARTITION BY alert_date
                          ORDER BY peak_score DESC, windows DESC, user_id)::INT AS queue_rank,
       user_id, peak_score, windows
FROM (SELECT window_start::DATE AS alert_date, user_id, max(risk_score) AS peak_score,
             count(*) AS windows
      FROM last_stored GROUP BY ALL)
QUALIFY queue_rank <= 50

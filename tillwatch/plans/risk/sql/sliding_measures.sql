-- Every window of the caller's relation "scored", by copying each payment into its ten windows.
WITH members AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS span FROM scored
)
SELECT user_id, span AS window_start, span + INTERVAL 10 MINUTE AS window_end,
       * EXCLUDE (user_id, span)
FROM $span_measures

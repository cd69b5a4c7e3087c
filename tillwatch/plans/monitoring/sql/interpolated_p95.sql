-- From the caller's relation buckets(window_end, label, bound, reached).
SELECT window_end, label, requests,
       CASE WHEN isinf(bound) THEN lower_bound
            ELSE lower_bound + (bound - lower_bound) * (0.95::DOUBLE * requests - below)
                               / (reached - below) END AS p95_s
FROM (SELECT *,
             max(reached) FILTER (isinf(bound)) OVER (PARTITION BY window_end, label) AS requests,
             lag(bound, 1, 0) OVER rising AS lower_bound, lag(reached, 1, 0) OVER rising AS below
      FROM buckets
      WINDOW rising AS (PARTITION BY window_end, label ORDER BY bound))
WHERE requests > 0 AND 100 * reached >= 95 * requests
QUALIFY bound = min(bound) OVER (PARTITION BY window_end, label)

-- Each request once per histogram bound.
SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
                  '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
FROM $completed_requests

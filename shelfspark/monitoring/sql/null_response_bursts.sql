-- Empty responses in each minute and the fifteen before it.
-- uses: log_signals
SELECT date_trunc('minute', ts) + to_minutes(later) AS minute_start, count(*) AS matches,
       (count(*) >= 10)::INT + (count(*) >= 20)::INT AS severity
FROM (SELECT ts, unnest(range(16)) AS later FROM log_signals WHERE well_formed AND null_response)
GROUP BY minute_start

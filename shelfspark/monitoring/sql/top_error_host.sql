-- The host with the most lines per problem and hour.
-- uses: log_signals
SELECT CASE WHEN disconnected THEN 'disconnect' ELSE 'null_response' END AS problem, hour_start, host,
       count(*) AS matches
FROM log_signals
WHERE well_formed AND (disconnected OR null_response)
GROUP BY problem, hour_start, host
QUALIFY row_number() OVER (PARTITION BY problem, hour_start ORDER BY matches DESC, host DESC) = 1

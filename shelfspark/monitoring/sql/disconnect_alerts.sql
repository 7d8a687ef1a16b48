-- Each hour of the system log, graded by its disconnects.
-- uses: log_signals, top_error_host
WITH hours AS (
    SELECT hour_start, count(*) FILTER (disconnected) AS matches
    FROM log_signals WHERE well_formed AND family = 'system' GROUP BY ALL
)
SELECT hours.*, (hours.matches >= 12)::INT + (hours.matches >= 20)::INT AS severity, host AS top_host,
       worst.matches AS top_host_matches
FROM hours
LEFT JOIN top_error_host worst ON worst.hour_start = hours.hour_start AND problem = 'disconnect' AND hours.matches >= 12

-- Each host's hourly memory low beside its logged errors.
-- uses: memory_utilisation, log_signals
WITH facts AS (
    SELECT host, date_trunc('hour', ts) AS hour_start, true AS sampled, available_kb FROM memory_utilisation
    UNION ALL BY NAME
    SELECT host, hour_start, disconnected, null_response, lost FROM log_signals WHERE well_formed
)
SELECT host, hour_start, count(sampled) AS samples, min(available_kb) AS min_available_kb,
       count(*) FILTER (disconnected) AS disconnects, count(*) FILTER (null_response) AS null_responses,
       count(*) FILTER (lost) AS lost_lines
FROM facts
GROUP BY ALL

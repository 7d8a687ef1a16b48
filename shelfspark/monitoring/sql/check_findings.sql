-- What each check finds at each of the example times, without the wording of its status line.
-- uses: log_signals, pending_job_backlog
WITH times AS (
    SELECT unnest(['2024-06-13 04:30', '2024-06-14 00:05', '2024-06-14 10:20', '2024-06-14 14:22:30',
                   '2024-09-01 12:00']::TIMESTAMP[]) AS checked_at
), this_hour AS (
    SELECT * FROM times JOIN log_signals ON well_formed AND hour_start = date_trunc('hour', checked_at) AND ts <= checked_at
), figures AS (
    SELECT checked_at,
           (SELECT count(*) FROM this_hour h WHERE h.checked_at = t.checked_at AND disconnected) AS disconnects,
           (SELECT host FROM this_hour h WHERE h.checked_at = t.checked_at AND disconnected
            GROUP BY host ORDER BY count(*) DESC, host DESC LIMIT 1) AS disconnect_host,
           (SELECT count(*) FROM log_signals WHERE well_formed AND null_response
            AND ts BETWEEN date_trunc('minute', checked_at) - INTERVAL 15 MINUTE AND checked_at) AS empties,
           (SELECT host FROM this_hour h WHERE h.checked_at = t.checked_at AND null_response
            GROUP BY host ORDER BY count(*) DESC, host DESC LIMIT 1) AS empty_host,
           (SELECT count(*) FILTER (lost) + count(*) FILTER (used / maximum >= 0.75)
            FROM this_hour h WHERE h.checked_at = t.checked_at AND family = 'stats') AS reports,
           (SELECT CASE WHEN bool_or(lost) OR max(used / maximum) >= 0.9 THEN 2
                        WHEN count(*) = 0 OR max(used / maximum) >= 0.75 THEN 1 ELSE 0 END
            FROM this_hour h WHERE h.checked_at = t.checked_at AND family = 'stats') AS service_severity,
           (SELECT count(DISTINCT d.id) FROM action_events e JOIN lookups d ON d.kind = 'job_definition' AND d.id = type_id
            WHERE e.kind = 'job' AND (state = 'error' OR error_output IS NOT NULL)
              AND event_time BETWEEN checked_at::DATE AND checked_at) AS failed
    FROM times t
)
SELECT checked_at, 'disconnects' AS check_name, disconnects AS observed,
       (disconnects >= 12)::INT + (disconnects >= 20)::INT AS severity, if(disconnects >= 12, disconnect_host, NULL) AS top_host
FROM figures
UNION ALL SELECT checked_at, 'null_responses', empties, (empties >= 10)::INT + (empties >= 20)::INT, empty_host FROM figures
UNION ALL SELECT checked_at, 'services', reports, service_severity, NULL FROM figures
UNION ALL SELECT checked_at, 'failed_jobs', failed, if(failed > 0, 2, 0), NULL FROM figures
UNION ALL SELECT checked_at, 'pending_jobs', pending, severity, NULL FROM times, pending_job_backlog

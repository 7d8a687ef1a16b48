-- Each period's failed job definitions, lost processes and full worker pools.
-- uses: log_signals
WITH statistics AS (
    SELECT *, regexp_extract_all(line, 'SERVICE \(([^)]*)\)', 1)[1] AS subject
    FROM log_signals
    WHERE family = 'stats' AND well_formed
), reports AS (
    SELECT hour_start AS period_start, 'full_pool' AS problem, host, subject, ts,
           CASE WHEN used / maximum >= 0.9 THEN 2 ELSE 1 END AS severity, ceil(100 * used / maximum)::BIGINT AS share
    FROM statistics
    WHERE used / maximum >= 0.75
    UNION ALL
    SELECT hour_start, 'lost_' || role, host, subject, ts, 2, NULL
    FROM statistics JOIN (VALUES ('listener'), ('master'), ('controller')) roles(role)
      ON contains(line, role || ' count: 0')
    UNION ALL
    SELECT event_time::DATE::TIMESTAMP, 'failed_job', NULL, d.name, event_time, 2, NULL
    FROM action_events e JOIN lookups d ON d.kind = 'job_definition' AND d.id = type_id
    WHERE e.kind = 'job' AND event_time IS NOT NULL AND (state = 'error' OR error_output IS NOT NULL)
)
SELECT period_start, problem, host, subject, count(*) AS report_count, min(ts) AS first_ts, max(ts) AS last_ts,
       max(severity) AS severity, max(share) AS peak_percent
FROM reports
GROUP BY ALL

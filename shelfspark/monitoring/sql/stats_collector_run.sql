-- The statistics log lines of every sample, with their files and severities.
-- uses: cpu_utilisation, service_census, memory_utilisation
WITH messages AS (
    SELECT host, ts, 'CPU' AS kind,
           'CPU : user:' || user_pct || ', idle:' || idle_pct || ', iow:' || iowait_pct || ', steal:' || steal_pct AS message,
           0 AS severity
    FROM cpu_utilisation
    UNION ALL
    SELECT host, ts, 'SERVICE',
           concat('SERVICE (', service, ') : listener count: ', listeners, ', drone count: ', drones, '/', max_children),
           CASE WHEN listeners = 0 THEN 2 WHEN max_children NOT BETWEEN 1 AND 999999999 THEN 0
                WHEN drones / max_children >= 0.9 THEN 2 WHEN drones / max_children >= 0.75 THEN 1 ELSE 0 END
    FROM service_census
    UNION ALL
    SELECT host, ts, 'RAM',
           'RAM : total:' || total_kb || ' kB, free:' || free_kb || ' kB, buffers:' || buffers_kb || ' kB, cached:'
           || cached_kb || ' kB, available:' || available_kb || ' kB, free%:' || free_pct || ', buffers%:' || buffers_pct
           || ', cached%:' || cached_pct || ', available%:' || available_pct,
           0
    FROM memory_utilisation
)
SELECT strftime(ts, '%Y/%m/%d/stats.%H.log') AS log_path, host, ts, kind,
       strftime(ts, '%Y-%m-%d %H:%M:%S') || ' ' || host || ' stats: ' || message AS line, severity
FROM messages
WHERE message IS NOT NULL

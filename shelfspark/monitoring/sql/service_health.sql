-- One status per expected or logged hour.
-- uses: log_signals
SELECT hour_start, count(seq) AS line_count, count(*) FILTER (lost) AS lost_lines,
       count(*) FILTER (used / maximum >= 0.75) AS saturated_lines,
       CASE WHEN lost_lines > 0 OR max(used / maximum) >= 0.9 THEN 2
            WHEN saturated_lines > 0 OR line_count = 0 THEN 1 ELSE 0 END AS severity
FROM generate_series(TIMESTAMP '2024-06-13', TIMESTAMP '2024-06-14 23:00:00', INTERVAL 1 HOUR) AS expected(hour_start)
FULL JOIN (SELECT * FROM log_signals WHERE well_formed AND family = 'stats') USING (hour_start)
GROUP BY hour_start

-- CPU percentages per host and hour.
-- uses: cpu_intervals
SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS intervals,
       100 * sum(ticks[1]) / sum(total) AS user_pct, 100 * sum(ticks[4]) / sum(total) AS idle_pct,
       100 * sum(ticks[5]) / sum(total) AS iowait_pct, 100 * sum(ticks[8]) / sum(total) AS steal_pct
FROM cpu_intervals
WHERE total IS NOT NULL
GROUP BY ALL

-- CPU percentages per interval, half up to two places.
-- uses: cpu_intervals
WITH shares AS (
    SELECT *, [(((100000 * part // total + 5) // 10)::BIGINT * 0.01)::DECIMAL(18, 2) FOR part IN ticks] AS pct
    FROM cpu_intervals
)
SELECT host, ts, previous_ts, pct[1] AS user_pct, pct[4] AS idle_pct, pct[5] AS iowait_pct, pct[8] AS steal_pct
FROM shares

-- One alert per statistics line with a pool at least three quarters in use.
-- uses: log_signals
SELECT seq, ts, host, used, maximum, ceil(100 * used / maximum)::BIGINT AS "percent",
       CASE WHEN used / maximum >= 0.9 THEN 2 ELSE 1 END AS severity, line
FROM log_signals
WHERE used / maximum >= 0.75

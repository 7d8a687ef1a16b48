-- One alert per statistics line and role with a count of 0.
-- uses: log_signals
SELECT seq, role, ts, host, 2 AS severity, line
FROM (SELECT *, unnest(['listener', 'master', 'controller']) AS role FROM log_signals WHERE family = 'stats')
WHERE contains(line, role || ' count: 0')

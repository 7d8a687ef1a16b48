-- Each server log line with the signs of trouble in it.
-- uses: log_ingest
WITH pools AS (
    SELECT seq, pool.used::BIGINT AS used, pool.maximum::BIGINT AS maximum
    FROM (SELECT *, regexp_extract(line, '(?i)drone count: (\d+)/(\d+)', ['used', 'maximum']) AS pool FROM log_lines)
    WHERE family = 'stats' AND contains(line, 'SERVICE') AND regexp_matches(pool.maximum, '[1-9]')
      AND length(pool.used) <= 9 AND length(pool.maximum) <= 9
)
SELECT seq, family, ts, date_trunc('hour', ts) AS hour_start, host, well_formed, line, used, maximum,
       family = 'system' AND contains(line, 'IS NOT CONNECTED TO THE NETWORK') AS disconnected,
       family = 'gateway' AND contains(line, 'Returning NULL') AS null_response,
       family = 'stats' AND regexp_matches(line, '(listener|master|controller) count: 0') AS lost
FROM log_ingest JOIN log_lines USING (seq, family) LEFT JOIN pools USING (seq)

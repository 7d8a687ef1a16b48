-- Each server log line's time, host and message, if it is well-formed.
WITH split AS (
    SELECT seq, family,
           regexp_extract(line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) ([^ ]+) (.*)', ['stamp', 'host', 'message'])
               AS p,
           try_strptime(p['stamp'], '%Y-%m-%d %H:%M:%S') AS ts
    FROM log_lines WHERE family IN ('gateway', 'system', 'stats')
)
SELECT seq, family, ts, CASE WHEN ts IS NOT NULL THEN p.host END AS host,
       CASE WHEN ts IS NOT NULL THEN p.message END AS message, ts IS NOT NULL AS well_formed
FROM split

-- The application log's sessions: lines linked, over any number of steps, by equal tokens or trace ids.
WITH RECURSIVE lines AS (
    SELECT seq, line, nullif(regexp_extract(line, '[0-9a-f]{32}'), '') AS token,
           nullif(regexp_extract(line, '^\[.+?\] \S+ \[.+?:\d+:.+?:\d+:(\d+)\]', 1), '') AS request,
           try_strptime(regexp_extract(line, '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\]', 1), '%Y-%m-%d %H:%M:%S') AS ts
    FROM log_lines WHERE family = 'trace' AND coalesce(token, request) IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.seq, b.seq AS other FROM lines a JOIN lines b USING (token)
    UNION
    SELECT a.seq, b.seq FROM lines a JOIN lines b USING (request)
), reached AS (
    SELECT seq, seq AS origin FROM lines
    UNION
    SELECT other, origin FROM reached JOIN links USING (seq) WHERE origin < other
)
SELECT first_seq, max(seq) AS last_seq, count(*) AS line_count, count(DISTINCT request) AS request_count,
       count(DISTINCT token) AS token_count, count(*) FILTER (contains(line, '[ERR')) AS error_lines,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM lines JOIN (SELECT seq, min(origin) AS first_seq FROM reached GROUP BY seq) USING (seq)
GROUP BY first_seq

-- The lines with the search text, and every later line that holds the token or trace id of a related line.
WITH RECURSIVE lines AS (
    SELECT seq, line, nullif(regexp_extract(line, '[0-9a-f]{32}'), '') AS token,
           nullif(regexp_extract(line, '^\[.+?\] \S+ \[.+?:\d+:.+?:\d+:(\d+)\]', 1), '') AS trace_id
    FROM log_lines WHERE family = 'trace'
), related AS (
    SELECT * FROM lines WHERE contains(line, 'payment declined')
    UNION
    SELECT later.*
    FROM related r JOIN lines later
      ON later.seq > r.seq AND (contains(later.line, r.token) OR contains(later.line, r.trace_id))
)
SELECT seq, line FROM related

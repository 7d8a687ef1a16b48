-- Per file, the errors and search hits, and every later line that holds the process id of a related line.
WITH RECURSIVE lines AS (
    SELECT seq, log_path, line, nullif(regexp_extract(line, '^\[.+?\] \S+ \[.+?:(\d+):.+', 1), '') AS process_id
    FROM log_lines WHERE family = 'trace'
), related AS (
    SELECT * FROM lines WHERE contains(line, 'payment declined') OR contains(line, '[ERR')
    UNION
    SELECT later.*
    FROM related r JOIN lines later
      ON later.log_path = r.log_path AND later.seq > r.seq AND contains(later.line, r.process_id)
)
SELECT seq, log_path, line FROM related

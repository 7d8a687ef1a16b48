-- The change of the eight counters between each host's consecutive usable samples.
WITH words AS (
    SELECT DISTINCT host, ts, regexp_extract_all(proc_stat, '\S+') AS words FROM host_samples
), usable AS (
    SELECT host, ts, [try_cast(word AS HUGEINT) FOR word IN words[2:9]] AS counters
    FROM words
    WHERE words[1] = 'cpu' AND len([word FOR word IN words[2:9] IF regexp_full_match(word, '\d{1,18}')]) = 8
), paired AS (
    SELECT *, lag(ts) OVER in_order AS previous_ts, lag(counters) OVER in_order AS previous
    FROM usable WINDOW in_order AS (PARTITION BY host ORDER BY ts)
), changed AS (
    SELECT host, ts, previous_ts, [counters[i] - previous[i] FOR i IN range(1, 9)] AS ticks
    FROM paired WHERE previous_ts IS NOT NULL
)
SELECT *, CASE WHEN list_min(ticks) >= 0 THEN nullif(list_sum(ticks), 0) END AS total FROM changed

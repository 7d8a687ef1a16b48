-- Memory amounts and percentages per sample, half up to two places.
WITH digits AS (
    SELECT DISTINCT host, ts,
           [regexp_extract_all(meminfo, '(?m)^' || gauge || ':[ \t]+(\d+)', 1)[-1]
            FOR gauge IN ['MemTotal', 'MemFree', 'Buffers', 'Cached']] AS numbers
    FROM host_samples
), gauges AS (
    SELECT host, ts, [CASE WHEN length(number) <= 12 THEN number::BIGINT END FOR number IN numbers] AS kb FROM digits
), shares AS (
    SELECT *, [((100000 * part // nullif(kb[1], 0) + 5) // 10 * 0.01)::DECIMAL(18, 2)
               FOR part IN [kb[2], kb[3], kb[4], kb[2] + kb[3] + kb[4]]] AS pct
    FROM gauges
)
SELECT host, ts, kb[1] AS total_kb, kb[2] AS free_kb, kb[3] AS buffers_kb, kb[4] AS cached_kb,
       kb[2] + kb[3] + kb[4] AS available_kb,
       pct[1] AS free_pct, pct[2] AS buffers_pct, pct[3] AS cached_pct, pct[4] AS available_pct
FROM shares

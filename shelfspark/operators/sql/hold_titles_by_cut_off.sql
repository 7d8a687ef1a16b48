-- The title of every hold, through the copies created before the run date (daily) and through those of any date.
-- uses: circulating_copies
WITH offered AS (
    SELECT true AS daily, * FROM circulating_copies WHERE create_date < '2024-06-15'
    UNION ALL
    SELECT false, * FROM circulating_copies
), holds AS (
    SELECT unnest([true, false]) AS daily, * FROM hold_requests
)
SELECT daily, id AS hold_id, hold_type, target, pickup_lib,
       CASE
           WHEN hold_type = 'T' THEN (SELECT min(bib_id) FROM offered c WHERE c.daily = h.daily AND bib_id = target)
           WHEN hold_type = 'V'
               THEN (SELECT min(bib_id) FROM offered c WHERE c.daily = h.daily AND call_number = target)
           WHEN hold_type = 'P' THEN (SELECT min(bib_id) FROM offered c WHERE c.daily = h.daily AND piece = target)
           WHEN hold_type IN ('C', 'F', 'R')
               THEN (SELECT min(bib_id) FROM offered c WHERE c.daily = h.daily AND c.id = target)
           WHEN hold_type = 'M' AND current_copy IS NULL
               THEN (SELECT min(id) FROM bib_records WHERE metarecord = target)
           WHEN hold_type = 'M' AND target IN (SELECT metarecord FROM bib_records)
               THEN (SELECT min(bib_id) FROM offered c WHERE c.daily = h.daily AND c.id = current_copy)
       END AS title_id
FROM holds h

-- Unfilled holds against holdable copies per title.
-- uses: holdable_copies
WITH stock AS (
    SELECT c.id, piece, record FROM copies c JOIN call_numbers v ON v.id = c.call_number
), wanted AS (
    SELECT CASE
               WHEN hold_type = 'T' THEN target
               WHEN hold_type = 'V' THEN (SELECT record FROM call_numbers v WHERE v.id = target)
               WHEN hold_type IN ('C', 'F', 'R') THEN (SELECT record FROM stock WHERE stock.id = target)
               WHEN hold_type = 'P' THEN (SELECT min(record) FROM stock WHERE piece = target)
               WHEN hold_type = 'M' THEN (SELECT min(id) FROM bib_records WHERE metarecord = target)
           END AS bib_id
    FROM hold_requests WHERE cancel_time IS NULL AND fulfillment_time IS NULL
), counts AS (
    SELECT bib_id, count(*) AS hold_count,
           (SELECT count(*) FROM holdable_copies c WHERE c.bib_id = wanted.bib_id) AS copy_count
    FROM wanted WHERE bib_id IS NOT NULL GROUP BY bib_id
)
SELECT *, 10 * hold_count / greatest(10 * copy_count, 1) AS ratio FROM counts

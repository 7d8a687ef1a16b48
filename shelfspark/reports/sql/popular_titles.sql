-- Titles and authors with at least one hold per copy.
-- uses: hold_copy_ratio, display_records
SELECT title, author, count(DISTINCT r.bib_id) AS record_count, count(v.id) AS volume_count, ratio
FROM hold_copy_ratio r
LEFT JOIN display_records t ON t.bib_id = r.bib_id
LEFT JOIN call_numbers v ON v.record = t.bib_id
WHERE ratio >= 1
GROUP BY ALL

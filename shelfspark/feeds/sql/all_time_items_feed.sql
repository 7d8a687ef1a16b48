-- Every undeleted circulating copy with its use over all time.
-- uses: circulating_copies, call_number_labels, display_records, item_funds
WITH use AS (
    SELECT target_copy, max(xact_start)::DATE AS last_circ, max(checkin_time)::DATE AS last_checkin,
           max(due_date)::DATE AS last_due,
           nullif(count(*) FILTER (xact_start::DATE > '1799-12-01'), 0) AS monthly_circs,
           nullif(count(*) FILTER (xact_start::DATE > '1799-01-01'), 0) AS annual_circs, count(*) AS all_circs
    FROM circulations GROUP BY ALL
)
SELECT c.id AS copy_id, barcode, c.bib_id AS biblio_id, t.isbn AS eans, circ_modifier, v.call_number,
       shelf AS copy_location, branch AS library, create_date::DATE AS create_date, s.name AS status,
       use.* EXCLUDE (target_copy), fund
FROM circulating_copies c
JOIN lookups s ON s.kind = 'status' AND s.id = c.status
LEFT JOIN call_number_labels v ON v.volume_id = c.call_number
LEFT JOIN display_records t ON t.bib_id = c.bib_id
LEFT JOIN use ON target_copy = c.id
LEFT JOIN item_funds f ON f.copy_id = c.id
WHERE NOT deleted

-- Each eligible copy's shelf, library, status, call number, title and ISBNs.
-- uses: circulating_copies, call_number_labels, display_records
SELECT c.id AS copy_id, shelf AS location, branch AS library, s.name AS status, v.call_number, c.bib_id, t.isbn AS eans
FROM circulating_copies c
JOIN lookups s ON s.kind = 'status' AND s.id = c.status
LEFT JOIN call_number_labels v ON v.volume_id = c.call_number
LEFT JOIN display_records t ON t.bib_id = c.bib_id
WHERE create_date < '2024-06-15'

-- Every undeleted copy in scope, for the stock export.
-- uses: exact_org_scope, lifetime_usage, item_prices, first_matching_note
SELECT c.id AS copy_id, v.record AS bib_id, shortname AS branch, last_loan_branch, barcode, last_use, checkouts,
       renewals, status, create_date::DATE AS date_added, price_cents, CASE WHEN floating > 0 THEN 'Y' END AS floating,
       left(note, 100) AS note, shelf.name AS location,
       CASE WHEN v.id IS NOT NULL
            THEN trim(concat_ws(' ', trim(p.name, ' '), trim(v.label, ' '), trim(s.name, ' ')), ' ') END AS call_number,
       b.simple_record.isbn[1] AS isbn
FROM copies c
JOIN exact_org_scope ON org_id = c.circ_lib
JOIN lifetime_usage u ON u.copy_id = c.id
JOIN item_prices i ON i.copy_id = c.id
LEFT JOIN first_matching_note n ON n.copy_id = c.id
LEFT JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
LEFT JOIN call_numbers v ON v.id = c.call_number
LEFT JOIN lookups p ON p.kind = 'prefix' AND p.id = v.prefix
LEFT JOIN lookups s ON s.kind = 'suffix' AND s.id = v.suffix
LEFT JOIN bib_records b ON b.id = v.record
WHERE NOT c.deleted

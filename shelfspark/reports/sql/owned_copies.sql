-- Copies with a known owning library, with their volume, shelf and title.
-- uses: display_records
SELECT c.*, u.name AS library, v.label, v.deleted AS volume_deleted, v.edit_date AS volume_edit_date,
       shelf.id IS NOT NULL AS shelved, shelf.name AS shelf, t.*,
       NOT c.deleted AND c.create_date::DATE BETWEEN '2022-01-01' AND '2024-06-14' AS added
FROM copies c
JOIN call_numbers v ON v.id = c.call_number
JOIN org_units u ON u.id = v.owning_lib
LEFT JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
LEFT JOIN display_records t ON t.bib_id = v.record

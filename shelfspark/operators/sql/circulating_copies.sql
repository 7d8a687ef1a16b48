-- The copies of any date that the collection feeds report on, with their title, shelf name and branch code.
-- uses: org_scope
SELECT c.*, v.record AS bib_id, shelf.name AS shelf, org_scope.shortname AS branch
FROM copies c
JOIN org_scope ON org_id = c.circ_lib
JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
LEFT JOIN call_numbers v ON v.id = c.call_number
WHERE c.circulate AND shelf.circulate AND c.circ_modifier <> ''

-- The copies that can fill a hold, with their title.
SELECT c.id AS copy_id, v.record AS bib_id
FROM copies c
JOIN call_numbers v ON v.id = c.call_number
JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
JOIN lookups s ON s.kind = 'status' AND s.id = c.status
WHERE NOT c.deleted AND c.holdable AND shelf.holdable AND s.holdable

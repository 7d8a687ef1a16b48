-- Each copy's oldest note for the stock export.
SELECT id AS copy_id, [n.value FOR n IN notes IF n.title ILIKE '%stockfeed%'][1] AS note
FROM copies
WHERE note IS NOT NULL

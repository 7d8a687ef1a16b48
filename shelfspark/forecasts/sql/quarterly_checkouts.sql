-- Each title's checkouts in the quarters before and from the cut-off.
SELECT record AS bib_id,
       count(*) FILTER (xact_start >= DATE '2024-03-01' - 92 AND xact_start < '2024-03-01') AS previous,
       count(*) FILTER (xact_start >= '2024-03-01' AND xact_start < DATE '2024-03-01' + 92) AS actual
FROM copies c
JOIN call_numbers v ON v.id = c.call_number
LEFT JOIN circulations ON target_copy = c.id AND parent_circ IS NULL
WHERE record IS NOT NULL
GROUP BY record
HAVING min(create_date) < '2024-03-01'

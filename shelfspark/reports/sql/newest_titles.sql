-- The titles of the ten newest copies per shelf name.
WITH ranked AS (
    SELECT shelf.name, call_number,
           row_number() OVER (PARTITION BY shelf.name ORDER BY create_date DESC, c.id DESC) AS place
    FROM copies c JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
    WHERE NOT deleted AND create_date IS NOT NULL AND shelf.name IS NOT NULL
)
SELECT name AS location, record AS bib_id, min(place)::INT AS newest_rank
FROM ranked JOIN call_numbers ON id = call_number
WHERE place <= 10 AND record IS NOT NULL
GROUP BY ALL

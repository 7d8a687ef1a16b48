-- The titles of the ten newest copies of all.
WITH ranked AS (
    SELECT call_number, row_number() OVER (ORDER BY create_date DESC, id DESC) AS place
    FROM copies WHERE NOT deleted AND create_date IS NOT NULL
)
SELECT record AS bib_id, min(place)::INT AS newest_rank
FROM ranked JOIN call_numbers ON id = call_number
WHERE place <= 10 AND record IS NOT NULL
GROUP BY ALL

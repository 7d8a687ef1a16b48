-- Loans and copies lent in the year to date, per owning library and shelf.
-- uses: owned_copies
SELECT library, shelf AS location, count(*) AS loan_count, count(DISTINCT c.id) AS copies_lent
FROM circulations JOIN owned_copies c ON c.id = target_copy
WHERE NOT aged AND shelved AND xact_start::DATE BETWEEN '2024-01-01' AND '2024-06-14'
GROUP BY ALL

-- Loans per shelf, month and library.
-- uses: library_loans
SELECT shelf.name AS location, month, library, count(*) AS loan_count
FROM library_loans
JOIN copies c ON c.id = target_copy
JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
GROUP BY ALL

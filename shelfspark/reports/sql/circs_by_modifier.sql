-- Loans per month, library and loan class.
-- uses: library_loans
SELECT month, library, circ_modifier AS modifier, count(*) AS loan_count
FROM library_loans JOIN copies c ON c.id = target_copy
WHERE circ_modifier <> ''
GROUP BY ALL

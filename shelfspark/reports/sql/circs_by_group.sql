-- Loans per month, patron group and library.
-- uses: library_loans
SELECT month, g.name AS patron_group, library, count(*) AS loan_count
FROM library_loans JOIN patrons p ON p.id = usr JOIN lookups g ON g.kind = 'patron_group' AND g.id = p.profile
WHERE in_days
GROUP BY ALL

-- Loans per month and library.
-- uses: library_loans
SELECT month, library, count(*) AS loan_count FROM library_loans GROUP BY ALL

-- Loans per hour of the day and library.
-- uses: library_loans
SELECT hour(xact_start)::INT AS hour, library, count(*) AS loan_count FROM library_loans WHERE in_days GROUP BY ALL

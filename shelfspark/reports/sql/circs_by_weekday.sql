-- Loans per day of the week.
-- uses: library_loans
SELECT dayname(xact_start) AS day_name, count(*) AS loan_count FROM library_loans WHERE in_days GROUP BY ALL

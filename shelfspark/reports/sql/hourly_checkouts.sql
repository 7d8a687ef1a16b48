-- Checkouts per workstation, date and hour.
-- uses: desk_loans
SELECT library, workstation, xact_start::DATE AS start_date, hour(xact_start)::INT AS hour, count(*) AS loan_count
FROM desk_loans
WHERE in_days
GROUP BY ALL

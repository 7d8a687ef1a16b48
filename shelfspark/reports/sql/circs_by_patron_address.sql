-- Each desk library's loans per borrower address.
-- uses: desk_loans, patron_addresses
SELECT library, street1, street2, city, state, post_code, count(DISTINCT id) AS loan_count
FROM desk_loans LEFT JOIN patron_addresses ON patron_id = usr
WHERE in_days
GROUP BY ALL

-- Each workstation's monthly checkouts and renewals.
-- uses: desk_loans
SELECT strftime(xact_start, '%Y-%m') AS month, library, workstation,
       CASE WHEN phone_renewal OR desk_renewal OR opac_renewal THEN 'RENEWAL' ELSE 'CHECKOUT' END AS circ_type,
       count(DISTINCT id) AS loan_count
FROM desk_loans
WHERE month BETWEEN '2022-01' AND '2024-06'
GROUP BY ALL

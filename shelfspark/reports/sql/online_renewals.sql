-- Online renewals per month.
SELECT strftime(xact_start, '%Y-%m') AS month, count(*) AS renewal_count
FROM circulations
WHERE NOT aged AND opac_renewal AND month BETWEEN '2022-01' AND '2024-06'
GROUP BY ALL

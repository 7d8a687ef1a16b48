-- The true loans and distinct borrowers per library and month, with totals over both.
SELECT circ_lib, strftime(xact_start, '%Y-%m') AS month, count(*) AS loan_count, count(DISTINCT usr) AS borrowers
FROM circulations
WHERE usr IS NOT NULL AND circ_lib IS NOT NULL AND xact_start IS NOT NULL
GROUP BY CUBE (circ_lib, month)

-- The hundred most lent titles of each year, ties going to the lower id.
WITH titles AS (
    SELECT year(xact_start)::INT AS year, record AS bib_id, count(*) AS loans
    FROM circulations JOIN copies c ON c.id = target_copy JOIN call_numbers v ON v.id = c.call_number
    WHERE xact_start IS NOT NULL AND record <> -1
    GROUP BY ALL
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY loans DESC, bib_id))::INT AS place, bib_id,
       loans AS loan_estimate, (sum(loans) OVER (PARTITION BY year))::BIGINT AS year_loans
FROM titles
QUALIFY place <= 100

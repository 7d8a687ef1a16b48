-- Every copy's own price in cents, or else its title's.
-- uses: list_prices
SELECT c.id AS copy_id, coalesce((abs(price)::DECIMAL(18, 2) * 100)::BIGINT, cents) AS price_cents,
       CASE WHEN price IS NOT NULL THEN 'copy' WHEN cents IS NOT NULL THEN 'title' END AS price_source
FROM copies c LEFT JOIN call_numbers v ON v.id = c.call_number LEFT JOIN list_prices ON bib_id = v.record

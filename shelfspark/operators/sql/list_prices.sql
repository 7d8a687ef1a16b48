-- The price printed beside each title's first ISBN, in cents.
-- uses: first_subfields
WITH amounts AS (
    SELECT bib_id, regexp_replace(text, '[^0-9.]', '', 'g') AS amount FROM first_subfields WHERE source = '020c'
)
SELECT bib_id, (try_cast(amount AS DECIMAL(8, 2))::DECIMAL(18, 2) * 100)::BIGINT AS cents
FROM amounts
WHERE regexp_full_match(amount, '\d+\.?\d*|\.\d+')

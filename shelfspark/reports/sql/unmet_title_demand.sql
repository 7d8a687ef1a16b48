-- Copies to buy per title for at most two holds per copy.
-- uses: hold_copy_ratio, holdable_copies
WITH ordered AS (
    SELECT bib_id, count(*) AS lines
    FROM acq_details ANTI JOIN holdable_copies USING (bib_id, copy_id)
    WHERE purchase_order IS NOT NULL AND state IN ('new', 'on-order')
    GROUP BY ALL
), prices AS (
    SELECT record AS bib_id, max(price) AS price FROM copies JOIN call_numbers v ON v.id = call_number GROUP BY ALL
)
SELECT bib_id, hold_count, copy_count, coalesce(lines, 0) AS on_order,
       ceil(hold_count / 2)::BIGINT - copy_count - on_order AS copies_to_buy,
       (copies_to_buy * price)::DECIMAL(18, 2) AS cost
FROM hold_copy_ratio LEFT JOIN ordered USING (bib_id) LEFT JOIN prices USING (bib_id)
WHERE copies_to_buy > 0 AND bib_id IN (SELECT id FROM bib_records)

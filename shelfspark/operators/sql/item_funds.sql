-- The fund on each copy's first order line that has a known one.
SELECT copy_id, f.name AS fund
FROM acq_details a JOIN lookups f ON f.kind = 'fund' AND f.id = a.fund
WHERE copy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY copy_id ORDER BY a.id) = 1

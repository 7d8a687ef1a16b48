-- The copies that the daily feeds report on.
-- uses: circulating_copies
SELECT id AS copy_id, barcode, circ_lib, shelf AS location, circ_modifier, deleted
FROM circulating_copies
WHERE create_date < '2024-06-15'

-- Uncatalogued items with a live loan at a known library.
SELECT DISTINCT dummy_title, dummy_author, barcode
FROM copies c JOIN circulations l ON l.target_copy = c.id JOIN org_units u ON u.id = l.circ_lib
WHERE call_number = -1 AND NOT aged

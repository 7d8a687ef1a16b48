-- Titles and call numbers by loan class and item type.
-- uses: owned_copies
SELECT DISTINCT circ_modifier AS modifier, item_type, label, title, shelf AS location
FROM owned_copies
WHERE circ_modifier <> ''

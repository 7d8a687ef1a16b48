-- Titles, call numbers and shelves by item type.
-- uses: owned_copies
SELECT DISTINCT item_type, label, title, shelf AS location
FROM owned_copies
WHERE circ_modifier <> '' AND item_type IS NOT NULL AND shelved

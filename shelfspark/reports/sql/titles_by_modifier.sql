-- Titles and call numbers by loan class.
-- uses: owned_copies
SELECT DISTINCT circ_modifier AS modifier, label, title FROM owned_copies WHERE circ_modifier <> ''

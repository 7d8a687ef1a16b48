-- Items added per library, loan class and shelf.
-- uses: owned_copies
SELECT library, circ_modifier AS modifier, shelf AS location, count(*) AS copy_count
FROM owned_copies
WHERE added AND shelved AND circ_modifier <> ''
GROUP BY ALL

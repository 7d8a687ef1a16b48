-- The loan class of each title's lowest-numbered live copy in scope.
-- uses: exact_org_scope
SELECT record AS bib_id, circ_modifier AS item_type
FROM copies c JOIN call_numbers v ON v.id = c.call_number JOIN exact_org_scope ON org_id = c.circ_lib
WHERE NOT c.deleted AND NOT v.deleted AND record IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record ORDER BY c.id) = 1

-- The units that may own stock, with the postcode and address chosen for each.
-- uses: exact_org_scope
WITH sites AS (
    SELECT * FROM (SELECT id, generate_subscripts(addresses, 1) AS place, unnest(addresses) AS a FROM org_units)
    WHERE a.post_code IS NOT NULL
)
SELECT u.id AS branch_id, u.shortname AS branch_code, u.name AS branch_name,
       (SELECT a.post_code FROM sites WHERE sites.id = u.id
        ORDER BY a.address_type = 'MAILING' NULLS LAST, place LIMIT 1) AS postal_code,
       (SELECT a.street1 || ' ' || a.street2 || ';' || a.city || ';' || a.state FROM sites WHERE sites.id = u.id
        ORDER BY a.address_type ILIKE '%mailing%' NULLS LAST, place LIMIT 1) AS address
FROM org_units u JOIN exact_org_scope ON org_id = u.id
WHERE can_have_vols

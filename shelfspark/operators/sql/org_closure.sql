-- Every unit with itself and each of its ancestors, and the fewest steps between them.
WITH RECURSIVE walk(org_id, ancestor_id, distance) AS (
    SELECT id, id, 0 FROM org_units
    UNION ALL
    SELECT org_id, parent.id, distance + 1
    FROM walk JOIN org_units u ON u.id = ancestor_id JOIN org_units parent ON parent.id = u.parent_ou
    WHERE distance < (SELECT count(*) FROM org_units)
)
SELECT ancestor_id, org_id, min(distance) AS distance, can_have_vols
FROM walk JOIN org_units ON id = org_id
GROUP BY ALL

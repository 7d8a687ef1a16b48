-- The units named exactly CONS, and all units below them.
WITH RECURSIVE below(id) AS (
    SELECT id FROM org_units WHERE shortname = 'CONS'
    UNION
    SELECT u.id FROM org_units u JOIN below ON u.parent_ou = below.id
)
SELECT id AS org_id, shortname FROM below JOIN org_units USING (id)

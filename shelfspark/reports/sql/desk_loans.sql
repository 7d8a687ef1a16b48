-- Live loans made at a known workstation of a known library.
SELECT l.* REPLACE (w.name AS workstation), u.name AS library,
       xact_start::DATE BETWEEN '2022-01-01' AND '2024-06-14' AS in_days
FROM circulations l
JOIN lookups w ON w.kind = 'workstation' AND w.id = l.workstation
JOIN org_units u ON u.id = w.owning_lib
WHERE NOT aged

-- Live loans of the reporting months at a known library.
SELECT l.*, u.name AS library, strftime(xact_start, '%Y-%m') AS month, xact_start::DATE <= '2024-06-14' AS in_days
FROM circulations l JOIN org_units u ON u.id = l.circ_lib
WHERE NOT aged AND month BETWEEN '2022-01' AND '2024-06'

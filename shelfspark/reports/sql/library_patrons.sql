-- Patrons with a known home library, with its name and that of their group.
SELECT p.*, u.name AS library, g.id IS NOT NULL AS grouped, g.name AS patron_group,
       coalesce(len([card FOR card IN cards IF card.active]), 0) AS active_cards,
       create_date::DATE BETWEEN '2022-01-01' AND '2024-06-14' AS added
FROM patrons p
JOIN org_units u ON u.id = p.home_ou
LEFT JOIN lookups g ON g.kind = 'patron_group' AND g.id = p.profile

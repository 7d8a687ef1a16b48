-- In-house uses per month.
-- uses: reported_events
SELECT month, count(*) AS use_count
FROM reported_events JOIN copies c ON c.id = copy_id JOIN org_units u ON u.id = c.circ_lib
WHERE kind = 'in_house'
GROUP BY ALL

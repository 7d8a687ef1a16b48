-- Loans of uncatalogued material per month, library and type.
-- uses: reported_events
SELECT month, u.name AS library, t.name AS noncat_type, count(*) AS loan_count
FROM reported_events e JOIN org_units u ON u.id = e.org_unit JOIN lookups t ON t.kind = 'noncat_type' AND t.id = type_id
WHERE e.kind = 'noncat'
GROUP BY ALL

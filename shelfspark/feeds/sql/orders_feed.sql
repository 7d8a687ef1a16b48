-- Copies on order per title and owning branch.
-- uses: org_scope
SELECT bib_id AS biblio_id, count(*) AS order_count, u.shortname AS branch
FROM acq_details a JOIN org_scope ON org_id = ordering_agency JOIN org_units u ON u.id = a.owning_lib
WHERE purchase_order IS NOT NULL AND state IN ('new', 'on-order')
GROUP BY ALL

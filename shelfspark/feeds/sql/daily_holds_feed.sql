-- Waiting holds per title, hold type and pickup branch.
-- uses: resolve_hold_titles
SELECT bib_id AS biblio_id, hold_type, count(*) AS hold_count, shortname AS holds_branch
FROM resolve_hold_titles JOIN org_units ON id = pickup_lib
GROUP BY ALL

-- All holds per title, hold type and pickup branch.
-- uses: hold_titles_by_cut_off, org_scope
SELECT title_id AS biblio_id, hold_type, count(*) AS hold_count, shortname AS holds_branch
FROM hold_titles_by_cut_off JOIN org_scope ON org_id = pickup_lib
WHERE NOT daily AND title_id IS NOT NULL
GROUP BY ALL

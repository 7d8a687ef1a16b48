-- Each branch's copies by whether the items feed has them and, if not, why.
-- uses: org_scope, daily_items_feed
SELECT shortname AS branch,
       CASE WHEN c.id IN (SELECT copy_id FROM daily_items_feed) THEN 'exported'
            WHEN coalesce(deleted, true) THEN 'deleted'
            WHEN NOT coalesce(c.circulate, false) THEN 'not for loan'
            WHEN NOT coalesce(shelf.circulate, false) THEN 'shelf not for loan'
            WHEN coalesce(circ_modifier, '') = '' THEN 'loan class excluded'
            WHEN s.id IS NULL THEN 'unknown status'
            ELSE 'too new' END AS outcome,
       count(*) AS copy_count
FROM copies c
JOIN org_scope ON org_id = circ_lib
LEFT JOIN lookups shelf ON shelf.kind = 'location' AND shelf.id = c.location
LEFT JOIN lookups s ON s.kind = 'status' AND s.id = c.status
GROUP BY branch, outcome

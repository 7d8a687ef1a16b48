-- Unfilled and total title holds per owned title and pickup library.
-- uses: exact_org_scope
SELECT target AS bib_id, pickup_lib,
       count(*) FILTER (fulfillment_time IS NULL AND cancel_time IS NULL) AS current_holds, count(*) AS total_holds
FROM hold_requests JOIN exact_org_scope ON org_id = pickup_lib
WHERE hold_type = 'T'
  AND target IN (SELECT record FROM call_numbers JOIN exact_org_scope ON org_id = owning_lib WHERE NOT deleted)
GROUP BY ALL

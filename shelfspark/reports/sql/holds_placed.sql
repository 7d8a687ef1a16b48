-- Holds placed per month and requesting library.
SELECT strftime(request_time, '%Y-%m') AS month, u.name AS library, count(DISTINCT h.id) AS hold_count,
       count(w.id) AS workstation_credits
FROM hold_requests h
JOIN org_units u ON u.id = request_lib
JOIN patrons p ON p.id = requestor
JOIN lookups g ON g.kind = 'patron_group' AND g.id = p.profile
LEFT JOIN lookups w ON w.kind = 'workstation' AND w.owning_lib = request_lib
WHERE month BETWEEN '2022-01' AND '2024-06'
GROUP BY ALL

-- Every unit's totals, including the units below it.
-- uses: org_closure
WITH stock AS (
    SELECT ancestor_id, record
    FROM copies c JOIN org_closure ON org_id = circ_lib LEFT JOIN call_numbers v ON v.id = c.call_number
    WHERE NOT c.deleted
), people AS (
    SELECT ancestor_id FROM patrons JOIN org_closure ON org_id = home_ou WHERE active AND NOT deleted
), lent AS (
    SELECT ancestor_id, usr FROM circulations JOIN org_closure ON org_id = circ_lib
), held AS (
    SELECT ancestor_id FROM hold_requests JOIN org_closure ON org_id = pickup_lib
    WHERE cancel_time IS NULL AND fulfillment_time IS NULL
)
SELECT u.id AS org_id, shortname,
       (SELECT count(*) FROM org_closure WHERE ancestor_id = u.id) AS unit_count,
       (SELECT count(*) FROM stock WHERE ancestor_id = u.id) AS copies,
       (SELECT count(DISTINCT record) FROM stock WHERE ancestor_id = u.id) AS titles,
       (SELECT count(*) FROM people WHERE ancestor_id = u.id) AS patrons,
       (SELECT count(*) FROM lent WHERE ancestor_id = u.id) AS loans,
       (SELECT count(DISTINCT usr) FROM lent WHERE ancestor_id = u.id) AS borrowers,
       (SELECT count(*) FROM held WHERE ancestor_id = u.id) AS open_holds
FROM org_units u

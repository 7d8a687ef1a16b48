-- Checkouts, renewals and check-ins per day, library and loan class.
WITH events AS (
    SELECT l.circ_lib, circ_modifier, parent_circ, unnest([xact_start, checkin_time])::DATE AS day,
           unnest([true, false]) AS outgoing
    FROM circulations l LEFT JOIN copies c ON c.id = target_copy
    WHERE NOT aged
)
SELECT day, circ_lib, circ_modifier, count(*) FILTER (outgoing AND parent_circ IS NULL) AS checkouts,
       count(parent_circ) FILTER (outgoing) AS renewals, count(*) FILTER (NOT outgoing) AS checkins
FROM events
WHERE day IS NOT NULL
GROUP BY ALL

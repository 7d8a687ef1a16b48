-- How much each copy was lent before the run date.
WITH earlier AS (
    SELECT target_copy AS copy_id, max(xact_start)::DATE AS last_circ, max(checkin_time)::DATE AS last_checkin,
           max(due_date)::DATE AS last_due, count(*) AS all_circs
    FROM circulations WHERE xact_start < '2024-06-15' AND target_copy IS NOT NULL GROUP BY ALL
)
SELECT copy_id, last_circ, last_checkin, last_due,
       (SELECT nullif(count(*), 0) FROM circulations
        WHERE target_copy = copy_id AND xact_start::DATE > '2024-05-15') AS monthly_circs,
       (SELECT nullif(count(*), 0) FROM circulations
        WHERE target_copy = copy_id AND xact_start::DATE > '2023-06-15') AS annual_circs,
       all_circs
FROM earlier

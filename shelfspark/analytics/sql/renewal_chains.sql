-- Each first checkout with all the loans that renew it.
WITH RECURSIVE members(root_id, root_copy, id, depth) AS (
    SELECT id, target_copy, id, 0 FROM circulations
    WHERE parent_circ IS NULL OR parent_circ NOT IN (SELECT id FROM circulations)
    UNION ALL
    SELECT root_id, root_copy, l.id, depth + 1 FROM members JOIN circulations l ON l.parent_circ = members.id
)
SELECT root_id, root_copy AS target_copy, count(*) AS loan_count, max(depth) AS depth, min(xact_start) AS first_start,
       max(due_date) AS last_due, bool_or(checkin_time IS NULL) AS is_open
FROM members JOIN circulations USING (id)
GROUP BY ALL

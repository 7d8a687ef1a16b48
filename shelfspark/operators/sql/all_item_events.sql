-- Everything that ever happened to a copy, as far as the live tables show it.
WITH reported(status, event) AS (
    VALUES (2, 'Bindery'), (3, 'Lost'), (4, 'Missing'), (5, 'In Process'), (6, 'In Transit'), (8, 'On Holds Shelf'),
           (9, 'On Order'), (11, 'Cataloging'), (13, 'Discard/Weed'), (14, 'Damaged')
)
SELECT target_copy AS copy_id, CASE WHEN parent_circ IS NULL THEN 'circ' ELSE 'renewal' END AS event,
       xact_start AS event_time, circ_lib AS unit, due_date::DATE AS due_date
FROM circulations WHERE NOT aged
UNION ALL
SELECT target_copy, 'checkin', checkin_time, circ_lib, NULL
FROM circulations WHERE NOT aged AND checkin_time IS NOT NULL
UNION ALL
SELECT id, 'deleted', edit_date, circ_lib, NULL FROM copies WHERE deleted
UNION ALL
SELECT id, event, edit_date, circ_lib, NULL FROM copies JOIN reported USING (status)

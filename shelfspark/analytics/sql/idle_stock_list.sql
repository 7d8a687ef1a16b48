-- Circulating copies unused since the cut-off.
WITH uses AS (
    SELECT target_copy AS copy_id, xact_start AS used, 1 AS loan FROM circulations
    UNION ALL
    SELECT copy_id, event_time, NULL FROM action_events WHERE kind = 'in_house'
), stock AS (
    SELECT c.*, record, greatest(count(record) OVER (PARTITION BY record) - 1, 0) AS other_copies
    FROM copies c LEFT JOIN call_numbers v ON v.id = c.call_number
    WHERE NOT c.deleted
)
SELECT id AS copy_id, record AS bib_id, circ_lib, price, max(used)::DATE AS last_use,
       count(loan) + coalesce(max(legacy_circ_count), 0) AS lifetime_loans, other_copies
FROM stock LEFT JOIN uses ON uses.copy_id = id
WHERE circulate AND create_date < '2023-06-15'
GROUP BY ALL
HAVING count(*) FILTER (used >= '2023-06-15') = 0

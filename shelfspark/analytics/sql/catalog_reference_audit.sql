-- Every id that points at no row.
WITH present(kind, id) AS (
    SELECT 'unit', id FROM org_units
    UNION SELECT kind, id FROM lookups WHERE kind IN ('location', 'status')
    UNION SELECT 'T', id FROM bib_records
    UNION SELECT 'M', metarecord FROM bib_records
    UNION SELECT 'V', id FROM call_numbers
    UNION SELECT unnest(['C', 'F', 'R']), id FROM copies
    UNION SELECT 'P', piece FROM copies
    UNION SELECT 'patron', id FROM patrons
    UNION SELECT 'loan', id FROM circulations
), pointers(table_name, column_name, row_id, missing_id, kind) AS (
    SELECT 'call_numbers', 'record', id, record, 'T' FROM call_numbers
    UNION ALL SELECT 'call_numbers', 'owning_lib', id, owning_lib, 'unit' FROM call_numbers
    UNION ALL SELECT 'copies', 'call_number', id, call_number, 'V' FROM copies
    UNION ALL SELECT 'copies', 'circ_lib', id, circ_lib, 'unit' FROM copies
    UNION ALL SELECT 'copies', 'location', id, location, 'location' FROM copies
    UNION ALL SELECT 'copies', 'status', id, status, 'status' FROM copies
    UNION ALL SELECT 'circulations', 'target_copy', id, target_copy, 'C' FROM circulations
    UNION ALL SELECT 'circulations', 'usr', id, usr, 'patron' FROM circulations
    UNION ALL SELECT 'circulations', 'parent_circ', id, parent_circ, 'loan' FROM circulations
    UNION ALL SELECT 'hold_requests', 'requestor', id, requestor, 'patron' FROM hold_requests
    UNION ALL SELECT 'hold_requests', 'target', id, target, hold_type FROM hold_requests
              WHERE hold_type IN ('T', 'V', 'C', 'F', 'R', 'P', 'M')
)
SELECT table_name, column_name, row_id, missing_id
FROM pointers ANTI JOIN present ON present.kind = pointers.kind AND present.id = missing_id
WHERE missing_id IS NOT NULL

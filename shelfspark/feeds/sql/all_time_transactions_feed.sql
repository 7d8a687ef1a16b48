-- All events of circulating copies at known units.
-- uses: circulating_copies, all_item_events
SELECT copy_id, barcode, bib_id AS biblio_id, event AS transaction_type, event_time::DATE AS transaction_date,
       u.shortname AS transaction_branch, due_date
FROM all_item_events JOIN circulating_copies c ON c.id = copy_id JOIN org_units u ON u.id = unit

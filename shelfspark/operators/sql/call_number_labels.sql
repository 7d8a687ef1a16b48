-- Each volume's title and full shelf mark.
SELECT v.id AS volume_id, v.record AS bib_id, trim(concat_ws(' ', p.name, v.label, s.name), ' ') AS call_number
FROM call_numbers v
LEFT JOIN lookups p ON p.kind = 'prefix' AND p.id = v.prefix
LEFT JOIN lookups s ON s.kind = 'suffix' AND s.id = v.suffix

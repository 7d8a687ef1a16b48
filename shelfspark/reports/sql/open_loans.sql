-- Unreturned loans due in the reporting days, once per card of the patron.
-- uses: library_patrons, patron_cards, display_records
SELECT DISTINCT patron_group, family_name, first_given_name, card.barcode AS card_barcode, title, label,
       c.barcode AS copy_barcode, due_date::DATE AS due_date
FROM circulations l
JOIN library_patrons p ON p.id = l.usr
LEFT JOIN patron_cards card ON patron_id = p.id
LEFT JOIN copies c ON c.id = l.target_copy
LEFT JOIN call_numbers v ON v.id = c.call_number
LEFT JOIN display_records ON bib_id = v.record
WHERE NOT aged AND checkin_time IS NULL AND due_date::DATE BETWEEN '2022-01-01' AND '2024-06-14'

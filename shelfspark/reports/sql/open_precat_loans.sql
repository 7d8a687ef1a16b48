-- Unreturned loans of uncatalogued items, once per card of the patron.
-- uses: library_loans, patron_cards
SELECT DISTINCT due_date::DATE AS due_date, family_name, first_given_name, card.barcode AS card_barcode, dummy_title,
       dummy_author
FROM library_loans l
JOIN copies c ON c.id = l.target_copy
LEFT JOIN patrons p ON p.id = l.usr
LEFT JOIN patron_cards card ON patron_id = p.id
WHERE in_days AND checkin_time IS NULL AND call_number = -1

-- Captured holds with item and requester; contact details need an address on file.
-- uses: display_records, patron_cards
SELECT DISTINCT label, title, c.barcode AS copy_barcode, card.barcode AS card_barcode, day_phone, evening_phone, email,
       capture_time::DATE AS capture_date
FROM hold_requests h
JOIN org_units u ON u.id = pickup_lib
LEFT JOIN copies c ON c.id = current_copy
LEFT JOIN call_numbers v ON v.id = c.call_number
LEFT JOIN display_records ON bib_id = v.record
LEFT JOIN patron_cards card ON patron_id = requestor
LEFT JOIN patrons p ON p.id = requestor AND len(p.addresses) > 0
WHERE capture_date BETWEEN '2022-01-01' AND '2024-06-14'

-- Names and addresses of patrons with an active card.
-- uses: library_patrons, patron_addresses
SELECT DISTINCT family_name, first_given_name, street1, street2, city, state, post_code
FROM library_patrons LEFT JOIN patron_addresses ON patron_id = id
WHERE active_cards > 0

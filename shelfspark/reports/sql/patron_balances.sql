-- Open bills per patron group, name and card.
-- uses: library_patrons, patron_cards
SELECT patron_group, family_name, first_given_name, barcode AS card_barcode, sum(amount)::DECIMAL(18, 2) AS balance_owed
FROM (SELECT *, unnest(open_balances) AS amount FROM library_patrons) LEFT JOIN patron_cards ON patron_id = id
GROUP BY ALL

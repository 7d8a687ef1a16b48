-- Inactive cards and their holders per library.
-- uses: library_patrons, patron_cards
SELECT library, count(*) AS card_count, count(DISTINCT id) AS patron_count
FROM library_patrons JOIN patron_cards card ON patron_id = id
WHERE NOT card.active
GROUP BY ALL

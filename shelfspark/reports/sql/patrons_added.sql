-- New patrons with active cards per library and postcode.
-- uses: library_patrons, patron_cards, patron_addresses
WITH newcomers AS (
    SELECT id, library, (sum(active_cards) OVER (PARTITION BY library))::BIGINT AS library_cards
    FROM library_patrons WHERE added
)
SELECT library, post_code, count(*) AS pair_count, count(DISTINCT id) AS patron_count, library_cards
FROM newcomers JOIN patron_cards card ON card.patron_id = id LEFT JOIN patron_addresses a ON a.patron_id = id
WHERE card.active
GROUP BY ALL

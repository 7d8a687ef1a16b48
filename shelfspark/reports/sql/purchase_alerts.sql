-- Titles with at least one hold per copy, per call number, with prices.
-- uses: hold_copy_ratio, display_records
WITH priced AS (SELECT record, label, price FROM call_numbers v LEFT JOIN copies c ON c.call_number = v.id),
     titles AS (SELECT record AS bib_id, max(price) AS title_price FROM priced GROUP BY ALL)
SELECT item_lang AS language, label, bib_id, author, title, isbn, publisher, pubdate, max(price) AS label_price,
       title_price, copy_count, hold_count, ratio
FROM hold_copy_ratio JOIN display_records USING (bib_id) JOIN titles USING (bib_id) JOIN priced ON record = bib_id
WHERE ratio >= 1 AND label BETWEEN '000' AND 'ZZZ'
GROUP BY ALL

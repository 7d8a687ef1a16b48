-- Every undeleted title owned in scope, for the stock export.
-- uses: exact_org_scope, title_headings, list_prices, title_item_type
SELECT bib_id, simple_record.isbn[1] AS isbn, title, left(simple_record.author, 50) AS author, edition, pub_year,
       publisher, cents AS price_cents, t.item_type, class_number
FROM bib_records
JOIN title_headings ON bib_id = id
LEFT JOIN list_prices USING (bib_id)
LEFT JOIN title_item_type t USING (bib_id)
WHERE NOT deleted
  AND id IN (SELECT record FROM call_numbers v JOIN exact_org_scope ON org_id = owning_lib WHERE NOT v.deleted)

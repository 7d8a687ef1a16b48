-- Each title as the public catalogue shows it.
SELECT id AS bib_id, simple_record.title, simple_record.author, simple_record.publisher, simple_record.pubdate,
       CASE WHEN simple_record.isbn IS NOT NULL THEN coalesce(array_to_string(simple_record.isbn, ','), '') END AS isbn,
       tcn_value, item_type, item_lang
FROM bib_records

-- Every title in circulation, described from its record.
-- uses: titles_in_scope, title_metadata, title_formats, display_records
SELECT bib_id AS biblio_id, isbn AS eans, formats AS material_type, coalesce(m.title, '') AS title, author,
       coalesce(series, '') AS series, coalesce(pub_date, '') AS pub_date,
       coalesce(m.publisher, '') AS publisher_supplier, coalesce(price, '') AS price
FROM titles_in_scope
LEFT JOIN title_metadata m USING (bib_id)
LEFT JOIN title_formats USING (bib_id)
LEFT JOIN display_records USING (bib_id)

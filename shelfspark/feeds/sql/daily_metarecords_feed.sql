-- The members of the edition groups with a waiting hold.
-- uses: resolve_hold_titles
SELECT metarecord, id AS biblio_id FROM bib_records
WHERE metarecord IN (SELECT target FROM resolve_hold_titles WHERE hold_type = 'M')

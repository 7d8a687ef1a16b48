-- The members of the edition groups that have ever had a hold.
-- uses: hold_titles_by_cut_off, org_scope
SELECT metarecord, id AS biblio_id FROM bib_records
WHERE metarecord IN (
    SELECT target FROM hold_titles_by_cut_off JOIN org_scope ON org_id = pickup_lib
    WHERE hold_type = 'M' AND NOT daily AND title_id IS NOT NULL)

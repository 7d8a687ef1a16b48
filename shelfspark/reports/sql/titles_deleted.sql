-- Titles deleted in the reporting days.
-- uses: display_records
SELECT DISTINCT title, author, pubdate, isbn, tcn_source, b.tcn_value
FROM bib_records b JOIN display_records ON bib_id = id
WHERE NOT active AND deleted AND edit_date::DATE BETWEEN '2022-01-01' AND '2024-06-14'

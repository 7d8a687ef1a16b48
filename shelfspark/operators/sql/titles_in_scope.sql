-- The titles that have an undeleted circulating copy.
-- uses: circulating_copies
SELECT DISTINCT bib_id FROM circulating_copies WHERE NOT deleted AND bib_id IS NOT NULL

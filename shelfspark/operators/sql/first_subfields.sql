-- The first subfield of each code within the first field of each tag, the two series tags counting as one.
-- uses: marc_subfields
WITH merged AS (SELECT * REPLACE (replace(tag, '440', '490') AS tag) FROM marc_subfields)
SELECT bib_id, tag || code AS source, text
FROM merged
QUALIFY field_no = min(field_no) OVER (PARTITION BY bib_id, tag)
    AND place = min(place) OVER (PARTITION BY bib_id, field_no, code)

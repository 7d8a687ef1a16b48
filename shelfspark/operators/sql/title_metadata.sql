-- What the titles feed takes from each readable record.
-- uses: marc_subfields
SELECT bib_id,
       trim(concat(string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag = '245' AND code = 'a'), ' ',
                   string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag = '245' AND code = 'b'), ' ',
                   string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag = '245' AND code = 'p')), ' ') AS title,
       string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag = '490' AND code = 'a') AS series,
       string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag IN ('260', '264') AND code = 'c') AS pub_date,
       string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag IN ('260', '264') AND code = 'b') AS publisher,
       string_agg(text, ' ' ORDER BY field_no, place) FILTER (tag IN ('020', '024') AND code = 'c') AS price
FROM marc_subfields
GROUP BY bib_id

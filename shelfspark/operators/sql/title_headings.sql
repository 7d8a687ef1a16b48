-- The assembled title, year and normalised headings of every record.
-- uses: marc_subfields, first_subfields
WITH plain AS (
    SELECT *, regexp_replace(lower(strip_accents(text)), '[''\[\]]', '', 'g') AS letters FROM first_subfields
), cut AS (
    SELECT *, CASE WHEN source LIKE '%a' THEN nullif(nullif(strpos(letters, ','), 0), length(letters)) END AS comma,
           regexp_replace(letters, '[^\pL\pN]', ' ', 'g') AS spaced
    FROM plain
), normalised AS (
    SELECT *, trim(regexp_replace(coalesce(spaced[:comma - 1] || ',' || spaced[comma + 1:], spaced), ' +', ' ', 'g'))
              AS heading
    FROM cut
)
SELECT id AS bib_id,
       (SELECT string_agg(text || CASE code WHEN 'a' THEN ': ' ELSE '' END, ' ' ORDER BY code, field_no, place)
        FROM marc_subfields s WHERE s.bib_id = id AND tag = '245' AND code IN ('a', 'b', 'n', 'p')) AS title,
       max(left(heading, 20)) FILTER (source = '250a') AS edition,
       max(left(regexp_replace(text, '[^0-9]', '', 'g'), 4)) FILTER (source = '260c') AS pub_year,
       max(left(heading, 100)) FILTER (source = '260b') AS publisher,
       max(left(heading, 20)) FILTER (source = '082a') AS class_number,
       max(left(heading, 100)) FILTER (source = '490a') AS series,
       max(left(heading, 20)) FILTER (source = '490v') AS series_volume
FROM bib_records LEFT JOIN normalised ON normalised.bib_id = id
GROUP BY id

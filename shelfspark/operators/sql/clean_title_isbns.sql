-- Every title's distinct 13-character ISBNs, in first-seen order.
WITH pieces AS (
    SELECT id, generate_subscripts(parts, 1) AS place, lower(regexp_replace(unnest(parts), '[-\s\v]', '', 'g')) AS piece
    FROM (SELECT id, string_split(array_to_string(simple_record.isbn, ';'), ';') AS parts FROM bib_records)
), cleaned AS (
    SELECT id, min(place) AS place,
           CASE
               WHEN regexp_matches(piece, '^0{12}[0x]') THEN NULL
               WHEN regexp_matches(piece, '^\d{12}[\dx]') THEN piece[:13]
               WHEN regexp_matches(piece, '^\d{9}[\dx]') THEN '978' || piece[:9] || (
                   (1000 - list_sum([('978' || piece)[i]::INT * (3 - 2 * (i % 2)) FOR i IN range(1, 13)])) % 10)
           END AS isbn
    FROM pieces GROUP BY id, isbn
)
SELECT id AS bib_id, coalesce(string_agg(isbn, ';' ORDER BY place), '') AS isbns
FROM bib_records LEFT JOIN cleaned USING (id)
GROUP BY id

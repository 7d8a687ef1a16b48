-- One row per subfield of every record that is not cut off, with its entities decoded.
WITH records AS (
    SELECT id, regexp_extract_all(marc, '(?s)<(?:\w+:)?datafield .*?</(?:\w+:)?datafield>') AS fields
    FROM bib_records WHERE regexp_matches(marc, '</(\w+:)?record>\s*$')
), fields AS (
    SELECT id, field_no, regexp_extract(field, 'tag=.(\w+)', 1) AS tag,
           regexp_extract_all(field, 'subfield code=[^<]*') AS subfields
    FROM (SELECT id, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field FROM records)
), subfields AS (
    SELECT id, field_no, tag, generate_subscripts(subfields, 1) AS place, unnest(subfields) AS subfield FROM fields
)
SELECT id AS bib_id, field_no, place, tag, regexp_extract(subfield, 'code=.(\w)', 1) AS code,
       coalesce(array_to_string([
           CASE WHEN part LIKE '&#%' THEN chr(part[3:-2]::INT)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[part], part)
                END
           FOR part IN regexp_extract_all(regexp_replace(subfield, '^[^>]*>', ''), '&[^;]+;|[^&]+')], ''), '') AS text
FROM subfields

-- Each title's search formats, ascending.
WITH listed AS (
    SELECT id, [a.value FOR a IN attrs IF a.attr = 'search_format' AND a.value IS NOT NULL] AS formats FROM bib_records
)
SELECT id AS bib_id, CASE WHEN len(formats) > 0 THEN array_to_string(list_sort(formats), ',') END AS formats FROM listed

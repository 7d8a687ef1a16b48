-- Title holds per pickup branch with title details, and the record written for each.
-- uses: exact_org_scope, title_hold_demand, title_headings
WITH formats AS (
    SELECT record AS bib_id, circ_modifier AS format
    FROM copies c JOIN call_numbers v ON v.id = c.call_number JOIN exact_org_scope ON org_id = c.circ_lib
    QUALIFY row_number() OVER (PARTITION BY record ORDER BY c.id) = 1
), described AS (
    SELECT bib_id, pickup_lib, shortname AS branch,
           CASE WHEN simple_record.isbn IS NOT NULL
                THEN coalesce(array_to_string(simple_record.isbn, ';'), '') END AS isbns,
           current_holds, total_holds, simple_record.author, title, simple_record.pubdate, series, series_volume, format
    FROM title_hold_demand
    JOIN exact_org_scope ON org_id = pickup_lib
    LEFT JOIN title_headings USING (bib_id)
    LEFT JOIN formats USING (bib_id)
    LEFT JOIN bib_records ON id = bib_id
), marked AS (
    SELECT *, [CASE WHEN text <> '' THEN '##' || text || '##' ELSE '' END
               FOR text IN [branch, isbns, author, title, pubdate, series, series_volume, format]] AS texts
    FROM described
)
SELECT * EXCLUDE (texts),
       concat_ws(',', bib_id, texts[1], texts[2], current_holds, total_holds, array_to_string(texts[3:], ','), '', '')
           AS line
FROM marked

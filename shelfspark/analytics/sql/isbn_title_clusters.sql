-- Each undeleted title with the lowest id, and the number, of the titles that shared ISBNs lead to.
-- uses: clean_title_isbns
WITH RECURSIVE numbered AS (
    SELECT bib_id, unnest(string_split(isbns, ';')) AS isbn
    FROM clean_title_isbns JOIN bib_records ON id = bib_id WHERE NOT deleted AND isbns <> ''
), reach(bib_id, other) AS (
    SELECT id, id FROM bib_records WHERE NOT deleted
    UNION
    SELECT reach.bib_id, b.bib_id FROM reach JOIN numbered a ON a.bib_id = other JOIN numbered b USING (isbn)
)
SELECT bib_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL

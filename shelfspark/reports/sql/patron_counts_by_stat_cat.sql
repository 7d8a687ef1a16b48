-- Patrons per library and listed entry of each statistical category.
-- uses: library_patrons
WITH tags AS (SELECT library, unnest(stat_cats) AS tag FROM library_patrons),
     listed AS (SELECT DISTINCT category, name FROM lookups WHERE kind = 'patron_stat_entry')
SELECT library, category, name AS entry, count(*) AS category_count, count(*) FILTER (tag.entry = name) AS entry_count
FROM tags JOIN listed ON listed.category = tag.category
GROUP BY ALL

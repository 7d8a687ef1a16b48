-- Items added per library and listed entry of each statistical category.
-- uses: owned_copies
WITH tags AS MATERIALIZED (SELECT library, unnest(stat_cats) AS tag FROM owned_copies WHERE added),
     listed AS (SELECT DISTINCT category, name FROM lookups WHERE kind = 'copy_stat_entry')
SELECT library, category, name AS entry, count(*) AS category_count, count(*) FILTER (tag.entry = name) AS entry_count
FROM tags JOIN listed ON listed.category = tag.category
GROUP BY ALL

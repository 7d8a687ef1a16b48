-- Active titles and their volumes per library.
SELECT u.name AS library, count(*) AS volume_count, count(DISTINCT b.id) AS title_count
FROM call_numbers v JOIN org_units u ON u.id = v.owning_lib JOIN bib_records b ON b.id = v.record
WHERE b.active AND NOT b.deleted
GROUP BY ALL

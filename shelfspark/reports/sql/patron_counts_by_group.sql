-- New patrons per library and patron group.
-- uses: library_patrons
SELECT library, patron_group, count(*) AS patron_count FROM library_patrons WHERE added AND grouped GROUP BY ALL

-- Each library's items held, added and deleted.
-- uses: owned_copies
SELECT library, count(*) FILTER (NOT deleted) AS copy_count, count(*) FILTER (added) AS added_count,
       count(*) FILTER (volume_deleted AND volume_edit_date::DATE BETWEEN '2022-01-01' AND '2024-06-14')
           AS deleted_count
FROM owned_copies
GROUP BY ALL

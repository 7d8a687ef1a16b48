-- Every undeleted circulating copy created before the run date, with its use until then.
-- uses: all_time_items_feed, copy_usage
SELECT copy_id, barcode, biblio_id, eans, circ_modifier, call_number, copy_location, library, create_date, status,
       copy_usage.* EXCLUDE (copy_id), fund
FROM all_time_items_feed LEFT JOIN copy_usage USING (copy_id)
WHERE create_date < '2024-06-15'

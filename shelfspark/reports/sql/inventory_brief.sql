-- The stock in a call number range, in brief.
-- uses: inventory_list
SELECT DISTINCT location, label, title, barcode FROM inventory_list

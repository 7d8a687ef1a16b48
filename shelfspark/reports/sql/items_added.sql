-- Items added in the reporting days.
-- uses: owned_copies
SELECT DISTINCT library, label, title, barcode FROM owned_copies WHERE added

-- Missing and damaged items.
-- uses: owned_copies
SELECT DISTINCT library, s.name AS status, label, title, barcode
FROM owned_copies c JOIN lookups s ON s.kind = 'status' AND s.id = c.status
WHERE s.id IN (4, 14)

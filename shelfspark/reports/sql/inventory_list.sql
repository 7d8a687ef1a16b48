-- The stock in a call number range, with full title details.
-- uses: owned_copies
SELECT DISTINCT shelf AS location, label, tcn_value, title, author, isbn, pubdate, publisher, barcode
FROM owned_copies
WHERE shelved AND label BETWEEN '000' AND 'ZZZ'

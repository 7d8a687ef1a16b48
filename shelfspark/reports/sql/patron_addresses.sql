-- One row per address on file.
SELECT id AS patron_id, unnest(addresses, recursive := true) FROM patrons

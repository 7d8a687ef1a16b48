-- One row per card.
SELECT id AS patron_id, unnest(cards, recursive := true) FROM patrons

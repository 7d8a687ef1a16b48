-- Transits per receiver, sender and month; only transits for holds show a sender.
-- uses: reported_events
SELECT receiver.shortname AS destination, sender.name AS source, month, count(*) AS transit_count
FROM reported_events
JOIN org_units receiver ON receiver.id = dest
LEFT JOIN org_units sender ON sender.id = org_unit AND hold_transit
WHERE kind = 'transit'
GROUP BY ALL

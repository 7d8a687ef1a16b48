-- Transits for holds per receiver, sender and month.
-- uses: reported_events
SELECT receiver.shortname AS destination, sender.name AS source, month, count(*) AS transit_count
FROM reported_events JOIN org_units receiver ON receiver.id = dest JOIN org_units sender ON sender.id = org_unit
WHERE kind = 'transit' AND hold_transit
GROUP BY ALL

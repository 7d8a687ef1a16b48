-- Each active service's listeners and workers per sample.
WITH samples AS (
    SELECT DISTINCT host, ts,
           [regexp_extract(p, 'AppBus (\w+) \[([^\]]+)\]', ['role', 'name']) FOR p IN processes] AS found
    FROM host_samples WHERE processes IS NOT NULL
), grid AS (
    SELECT *, unnest((SELECT list(lookups) FROM lookups WHERE kind = 'service' AND active)) AS s FROM samples
)
SELECT host, ts, s.id AS service_id, s.name AS service,
       len([p FOR p IN found IF p.name = s.name AND lower(p.role) = 'listener']) AS listeners,
       len([p FOR p IN found IF p.name = s.name AND lower(p.role) = 'drone']) AS drones, s.max_children
FROM grid

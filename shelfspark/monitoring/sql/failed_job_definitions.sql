-- The job definitions that failed on each day with jobs.
WITH outcomes AS (
    SELECT DISTINCT event_time::DATE AS day, d.id, d.name
    FROM action_events e
    LEFT JOIN lookups d
      ON d.kind = 'job_definition' AND d.id = type_id AND (state = 'error' OR error_output IS NOT NULL)
    WHERE e.kind = 'job' AND event_time IS NOT NULL
)
SELECT day, count(id) AS failed_count, coalesce(string_agg(name, ',' ORDER BY name), '') AS failed_names,
       CASE WHEN count(id) > 0 THEN 2 ELSE 0 END AS severity
FROM outcomes
GROUP BY day

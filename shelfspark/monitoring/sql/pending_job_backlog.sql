-- The pending job events, graded.
SELECT count(*) AS pending, (count(*) > 900000)::INT + (count(*) > 1000000)::INT AS severity
FROM action_events
WHERE kind = 'job' AND state = 'pending'
